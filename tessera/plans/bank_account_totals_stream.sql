SELECT acc_number, COUNT(*) AS n_transactions, CAST(SUM(amount) AS DECIMAL(38,2)) AS tot_amount
FROM bank_transactions
GROUP BY acc_number
