SELECT DISTINCT table_name, row_key, problem FROM (
  SELECT 'bank_customer' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'duplicate_key' AS problem
    FROM bank_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'bank_customer', NULL, 'null_key' FROM bank_customer WHERE customer_id IS NULL
  UNION ALL SELECT 'bank_account', CAST(acc_number AS VARCHAR), 'duplicate_key'
    FROM bank_account WHERE acc_number IS NOT NULL GROUP BY acc_number HAVING COUNT(*) > 1
  UNION ALL SELECT 'bank_account', NULL, 'null_key' FROM bank_account WHERE acc_number IS NULL
  UNION ALL SELECT 'bank_owns', CAST(customer_id AS VARCHAR) || ':' || CAST(acc_number AS VARCHAR), 'duplicate_key'
    FROM bank_owns WHERE customer_id IS NOT NULL AND acc_number IS NOT NULL
    GROUP BY customer_id, acc_number HAVING COUNT(*) > 1
  UNION ALL SELECT 'bank_owns', NULL, 'null_key' FROM bank_owns WHERE customer_id IS NULL OR acc_number IS NULL
  UNION ALL SELECT 'bank_transactions', CAST(trans_number AS VARCHAR) || ':' || CAST(acc_number AS VARCHAR), 'duplicate_key'
    FROM bank_transactions WHERE trans_number IS NOT NULL AND acc_number IS NOT NULL
    GROUP BY trans_number, acc_number HAVING COUNT(*) > 1
  UNION ALL SELECT 'bank_transactions', NULL, 'null_key' FROM bank_transactions
    WHERE trans_number IS NULL OR acc_number IS NULL
  UNION ALL SELECT 'bank_employee', CAST(sin AS VARCHAR), 'duplicate_key'
    FROM bank_employee WHERE sin IS NOT NULL GROUP BY sin HAVING COUNT(*) > 1
  UNION ALL SELECT 'bank_employee', NULL, 'null_key' FROM bank_employee WHERE sin IS NULL
  UNION ALL SELECT 'bank_branch', CAST(branch_number AS VARCHAR), 'duplicate_key'
    FROM bank_branch WHERE branch_number IS NOT NULL GROUP BY branch_number HAVING COUNT(*) > 1
  UNION ALL SELECT 'bank_branch', NULL, 'null_key' FROM bank_branch WHERE branch_number IS NULL
  UNION ALL SELECT 'bank_owns',
      CASE WHEN o.acc_number IS NOT NULL THEN CAST(o.customer_id AS VARCHAR) || ':' || CAST(o.acc_number AS VARCHAR) END,
      'missing_customer'
    FROM bank_owns o WHERE o.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_customer c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'bank_owns',
      CASE WHEN o.customer_id IS NOT NULL THEN CAST(o.customer_id AS VARCHAR) || ':' || CAST(o.acc_number AS VARCHAR) END,
      'missing_account'
    FROM bank_owns o WHERE o.acc_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_account a WHERE a.acc_number = o.acc_number)
  UNION ALL SELECT 'bank_transactions',
      CASE WHEN t.trans_number IS NOT NULL THEN CAST(t.trans_number AS VARCHAR) || ':' || CAST(t.acc_number AS VARCHAR) END,
      'missing_account'
    FROM bank_transactions t WHERE t.acc_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_account a WHERE a.acc_number = t.acc_number)
  UNION ALL SELECT 'bank_account', CAST(a.acc_number AS VARCHAR), 'missing_branch'
    FROM bank_account a WHERE a.branch_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_branch b WHERE b.branch_number = a.branch_number)
  UNION ALL SELECT 'bank_employee', CAST(e.sin AS VARCHAR), 'missing_branch'
    FROM bank_employee e WHERE e.branch_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_branch b WHERE b.branch_number = e.branch_number)
  UNION ALL SELECT 'bank_branch', CAST(b.branch_number AS VARCHAR), 'missing_manager'
    FROM bank_branch b WHERE b.manager_sin IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_employee e WHERE e.sin = b.manager_sin)
) p
