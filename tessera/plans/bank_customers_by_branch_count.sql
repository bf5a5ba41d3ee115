SELECT c.customer_id, c.first_name, c.last_name
FROM bank_customer c
JOIN (SELECT o.customer_id, COUNT(DISTINCT a.branch_number) AS n
      FROM bank_owns o JOIN bank_account a ON a.acc_number = o.acc_number
      GROUP BY o.customer_id) k ON k.customer_id = c.customer_id
WHERE k.n >= 4
ORDER BY c.last_name ASC NULLS FIRST, c.first_name ASC NULLS FIRST, c.customer_id
LIMIT 5
