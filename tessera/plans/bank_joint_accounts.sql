SELECT o.acc_number, CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS n_owners,
       a.acc_type, a.branch_number
FROM bank_owns o LEFT JOIN bank_account a ON a.acc_number = o.acc_number
GROUP BY o.acc_number, a.acc_type, a.branch_number
HAVING COUNT(DISTINCT o.customer_id) >= 2
