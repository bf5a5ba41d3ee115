SELECT DISTINCT o.customer_id
FROM bank_owns o
JOIN bank_account a ON a.acc_number = o.acc_number
JOIN bank_branch b ON b.branch_number = a.branch_number
WHERE b.branch_name = 'New York'
  AND o.customer_id NOT IN (
    SELECT o2.customer_id
    FROM bank_owns o2
    JOIN bank_account a2 ON a2.acc_number = o2.acc_number
    JOIN bank_branch b2 ON b2.branch_number = a2.branch_number
    WHERE b2.branch_name = 'London')
ORDER BY o.customer_id
LIMIT 5
