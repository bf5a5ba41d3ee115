WITH aged AS (
  SELECT income,
         year(DATE '2020-01-01') - year(birth_date)
           - CASE WHEN month(DATE '2020-01-01') < month(birth_date)
                    OR (month(DATE '2020-01-01') = month(birth_date)
                        AND day(DATE '2020-01-01') < day(birth_date)) THEN 1 ELSE 0 END AS age
  FROM bank_customer
), old AS (
  SELECT COUNT(*) AS n, CAST(SUM(income) AS DOUBLE) / COUNT(income) AS m FROM aged WHERE age > 60
), young AS (
  SELECT COUNT(*) AS n, CAST(SUM(income) AS DOUBLE) / COUNT(income) AS m FROM aged WHERE age < 20
)
SELECT old.m AS over_sixty_avg_income, young.m AS under_twenty_avg_income
FROM old, young
WHERE old.n > 0 AND young.n > 0
