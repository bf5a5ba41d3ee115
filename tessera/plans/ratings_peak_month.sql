WITH ranked AS (
  SELECT id, month, rates,
         row_number() OVER (PARTITION BY id ORDER BY rates DESC, month ASC) AS rn,
         SUM(rates) OVER (PARTITION BY id) AS tot
  FROM ratings
  WHERE rates IS NOT NULL
)
SELECT id, month AS peak_month, rates AS peak_rates, CAST(tot AS BIGINT) AS total_rates
FROM ranked
WHERE rn = 1
