SELECT c.customer_id, c.last_name, c.first_name, c.income,
       CAST(SUM(a.balance) AS DOUBLE) / COUNT(a.balance) AS avg_balance
FROM bank_customer c
JOIN bank_owns o ON o.customer_id = c.customer_id
JOIN bank_account a ON a.acc_number = o.acc_number
WHERE c.last_name ILIKE 'S%e%'
GROUP BY c.customer_id, c.last_name, c.first_name, c.income
HAVING COUNT(*) >= 4
ORDER BY c.customer_id
LIMIT 5
