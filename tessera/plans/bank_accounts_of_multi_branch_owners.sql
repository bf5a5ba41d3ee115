WITH holdings AS (
  SELECT o.customer_id, o.acc_number, a.branch_number
  FROM bank_owns o JOIN bank_account a ON a.acc_number = o.acc_number
), qualified AS (
  SELECT c.customer_id, c.income FROM bank_customer c
  WHERE c.income > 90000
    AND EXISTS (SELECT 1 FROM holdings h JOIN bank_branch b ON b.branch_number = h.branch_number
                WHERE h.customer_id = c.customer_id AND b.branch_name = 'London')
    AND EXISTS (SELECT 1 FROM holdings h JOIN bank_branch b ON b.branch_number = h.branch_number
                WHERE h.customer_id = c.customer_id AND b.branch_name = 'Latveria')
)
SELECT q.customer_id, q.income, h.acc_number, h.branch_number
FROM qualified q JOIN holdings h ON h.customer_id = q.customer_id
ORDER BY q.customer_id, h.acc_number
LIMIT 5
