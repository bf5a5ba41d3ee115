SELECT e.sin, e.first_name, e.last_name, e.salary, b.branch_name
FROM bank_employee e
LEFT JOIN bank_branch b ON b.manager_sin = e.sin
WHERE e.salary > 70000
ORDER BY b.branch_name DESC NULLS LAST, e.sin
LIMIT 5
