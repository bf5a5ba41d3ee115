SELECT CAST(COUNT(*) AS BIGINT) AS n_employees,
       CAST(COUNT(DISTINCT e.last_name) AS BIGINT) AS n_last_names
FROM bank_employee e
WHERE e.branch_number IN (SELECT branch_number FROM bank_branch WHERE branch_name = 'New York')
