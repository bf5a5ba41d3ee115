SELECT acc_number, trans_number, amount, CAST(total AS DECIMAL(38, 2)) AS tot_amount,
       CAST(balance - total AS DECIMAL(38, 2)) AS cur_balance
FROM (SELECT *, SUM(amount) OVER (PARTITION BY acc_number ORDER BY trans_number) AS total FROM bank_transactions)
JOIN bank_account USING (acc_number)
