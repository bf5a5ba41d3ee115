SELECT first_name, last_name, income
FROM bank_customer
WHERE income BETWEEN 60000 AND 70000
ORDER BY income DESC, last_name ASC NULLS FIRST, first_name ASC NULLS FIRST
LIMIT 5
