SELECT first_name, last_name, income
FROM bank_customer c
WHERE EXISTS (SELECT 1 FROM bank_customer p
              WHERE p.last_name = 'Butler' AND p.income IS NOT NULL AND c.income > 2 * p.income)
ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, income ASC
LIMIT 5
