WITH s AS (
  SELECT b.branch_number, b.branch_name,
         CAST((SELECT COUNT(*) FROM bank_account a WHERE a.branch_number = b.branch_number) AS BIGINT) AS n_accounts,
         CAST((SELECT SUM(a.balance) FROM bank_account a WHERE a.branch_number = b.branch_number) AS DECIMAL(38,2)) AS total_balance,
         (SELECT COUNT(*) FROM bank_employee e WHERE e.branch_number = b.branch_number) AS n_employees,
         (SELECT SUM(e.salary) FROM bank_employee e WHERE e.branch_number = b.branch_number) AS total_salary
  FROM bank_branch b
)
SELECT branch_number, branch_name, n_accounts, total_balance,
       CAST(dense_rank() OVER (ORDER BY total_balance DESC NULLS LAST) AS BIGINT) AS deposit_rank,
       CASE WHEN n_employees > 0 THEN CAST(total_salary AS DOUBLE) / n_employees END AS payroll_per_employee
FROM s
