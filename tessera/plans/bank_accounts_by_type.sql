SELECT o.customer_id, a.acc_type, a.acc_number, a.balance
FROM bank_owns o
JOIN bank_account a ON a.acc_number = o.acc_number
WHERE a.acc_type IN ('BUS', 'SAV')
  AND o.customer_id IN (SELECT customer_id FROM bank_customer)
ORDER BY o.customer_id, a.acc_type, a.acc_number
LIMIT 5
