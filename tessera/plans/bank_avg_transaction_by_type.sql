SELECT b.branch_name, a.acc_type,
       CAST(SUM(t.amount) AS DOUBLE) / COUNT(t.amount) AS avg_amount
FROM bank_transactions t
JOIN bank_account a ON a.acc_number = t.acc_number
JOIN bank_branch b ON b.branch_number = a.branch_number
WHERE a.branch_number IN (SELECT branch_number FROM bank_account
                          GROUP BY branch_number HAVING COUNT(*) >= 50)
GROUP BY b.branch_name, a.acc_type
ORDER BY b.branch_name ASC NULLS FIRST, a.acc_type ASC NULLS FIRST
LIMIT 5
