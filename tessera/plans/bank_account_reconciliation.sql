SELECT a.acc_number, a.balance,
       CAST(SUM(t.amount) AS DECIMAL(38,2)) AS tot_amount,
       CAST(a.balance - SUM(t.amount) AS DECIMAL(38,2)) AS cur_balance
FROM bank_account a
JOIN bank_branch b ON b.branch_number = a.branch_number
JOIN bank_transactions t ON t.acc_number = a.acc_number
WHERE b.branch_name = 'London'
GROUP BY a.acc_number, a.balance
HAVING COUNT(*) >= 10
ORDER BY tot_amount ASC NULLS FIRST, a.acc_number
LIMIT 5
