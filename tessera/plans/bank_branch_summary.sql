SELECT b.branch_number, b.branch_name,
       m.first_name AS manager_first_name, m.last_name AS manager_last_name,
       CAST((SELECT COUNT(*) FROM bank_employee e WHERE e.branch_number = b.branch_number) AS BIGINT) AS n_employees,
       CAST((SELECT SUM(e.salary) FROM bank_employee e WHERE e.branch_number = b.branch_number) AS DECIMAL(38,2)) AS total_salary,
       CAST((SELECT COUNT(*) FROM bank_account a WHERE a.branch_number = b.branch_number) AS BIGINT) AS n_accounts,
       CAST((SELECT SUM(a.balance) FROM bank_account a WHERE a.branch_number = b.branch_number) AS DECIMAL(38,2)) AS total_balance
FROM bank_branch b
LEFT JOIN bank_employee m ON m.sin = b.manager_sin
