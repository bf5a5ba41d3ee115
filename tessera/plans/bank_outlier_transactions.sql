WITH acc AS (
  SELECT a.acc_number, a.acc_type, SUM(t.amount) AS s, COUNT(t.amount) AS c
  FROM bank_account a JOIN bank_transactions t ON t.acc_number = a.acc_number
  WHERE a.acc_type IS NOT NULL
  GROUP BY a.acc_number, a.acc_type
), typ AS (
  SELECT acc_type, SUM(s) AS ts, SUM(c) AS tc FROM acc GROUP BY acc_type
), hit AS (
  SELECT acc.acc_number, acc.acc_type FROM acc JOIN typ USING (acc_type)
  WHERE acc.c > 0 AND typ.tc > 0 AND acc.s * typ.tc >= 3 * typ.ts * acc.c
)
SELECT hit.acc_type, t.acc_number, t.trans_number, t.amount
FROM bank_transactions t JOIN hit ON hit.acc_number = t.acc_number
ORDER BY hit.acc_type, t.acc_number, t.trans_number
LIMIT 5
