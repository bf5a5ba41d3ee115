SELECT CAST(SUM(e.salary) AS DECIMAL(38,2)) AS total_salary
FROM bank_employee e
WHERE e.branch_number IN (SELECT branch_number FROM bank_branch WHERE branch_name = 'New York')
