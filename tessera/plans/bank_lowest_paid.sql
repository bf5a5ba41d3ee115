WITH staff AS (
  SELECT e.* FROM bank_employee e
  JOIN bank_branch b ON b.branch_number = e.branch_number
  WHERE b.branch_name = 'London'
)
SELECT sin, first_name, last_name, salary
FROM staff
WHERE salary <= ALL (SELECT salary FROM staff)
ORDER BY sin
LIMIT 5
