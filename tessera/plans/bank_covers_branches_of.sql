WITH holdings AS (
  SELECT o.customer_id, a.branch_number
  FROM bank_owns o JOIN bank_account a ON a.acc_number = o.acc_number
), divisor AS (
  SELECT DISTINCT h.branch_number FROM holdings h
  JOIN bank_customer c ON c.customer_id = h.customer_id
  WHERE c.first_name = 'Helen' AND c.last_name = 'Morgan'
)
SELECT c.customer_id, c.first_name, c.last_name, c.income
FROM bank_customer c
WHERE c.income > 5000
  AND EXISTS (SELECT 1 FROM divisor)
  AND NOT EXISTS (SELECT 1 FROM divisor d
                  WHERE NOT EXISTS (SELECT 1 FROM holdings h
                                    WHERE h.customer_id = c.customer_id
                                      AND h.branch_number = d.branch_number))
ORDER BY c.income DESC, c.customer_id
LIMIT 5
