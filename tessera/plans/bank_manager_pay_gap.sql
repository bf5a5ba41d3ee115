SELECT e.sin, b.branch_name, e.salary,
       CAST(m.salary - e.salary AS DECIMAL(38,2)) AS salary_gap
FROM bank_branch b
JOIN bank_employee m ON m.sin = b.manager_sin AND m.branch_number = b.branch_number
JOIN bank_employee e ON e.branch_number = b.branch_number
WHERE b.branch_name IN ('New York', 'London', 'Berlin')
ORDER BY salary_gap ASC NULLS FIRST, e.sin
LIMIT 5
