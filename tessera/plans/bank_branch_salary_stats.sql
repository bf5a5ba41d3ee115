SELECT b.branch_name,
       CAST(MAX(e.salary) - MIN(e.salary) AS DECIMAL(38,2)) AS salary_gap,
       CAST(SUM(e.salary) AS DOUBLE) / COUNT(e.salary) AS avg_salary
FROM bank_employee e
JOIN bank_branch b ON b.branch_number = e.branch_number
GROUP BY b.branch_number, b.branch_name
ORDER BY b.branch_name, b.branch_number
LIMIT 5
