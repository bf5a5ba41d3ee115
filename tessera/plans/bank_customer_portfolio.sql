WITH tx AS (
  SELECT acc_number, COUNT(*) AS n_tx, SUM(amount) AS tx_sum FROM bank_transactions GROUP BY acc_number
), held AS (
  SELECT DISTINCT o.customer_id, o.acc_number FROM bank_owns o
), per AS (
  SELECT h.customer_id, COUNT(*) AS n_accounts, COUNT(DISTINCT a.branch_number) AS n_branches,
         SUM(a.balance) AS total_balance, SUM(tx.n_tx) AS n_transactions, SUM(tx.tx_sum) AS total_amount
  FROM held h JOIN bank_account a ON a.acc_number = h.acc_number
  LEFT JOIN tx ON tx.acc_number = h.acc_number
  GROUP BY h.customer_id
)
SELECT c.customer_id,
       CAST(COALESCE(per.n_accounts, 0) AS BIGINT) AS n_accounts,
       CAST(COALESCE(per.n_branches, 0) AS BIGINT) AS n_branches,
       CAST(per.total_balance AS DECIMAL(38,2)) AS total_balance,
       CAST(COALESCE(per.n_transactions, 0) AS BIGINT) AS n_transactions,
       CAST(per.total_amount AS DECIMAL(38,2)) AS total_amount
FROM bank_customer c LEFT JOIN per ON per.customer_id = c.customer_id
