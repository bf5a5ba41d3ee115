SELECT b.branch_name, a.acc_number, a.balance
FROM bank_account a
JOIN bank_branch b ON b.branch_number = a.branch_number
JOIN bank_employee e ON e.sin = b.manager_sin
WHERE e.first_name = 'Phillip' AND e.last_name = 'Edwards' AND a.balance > 110000
ORDER BY a.acc_number
LIMIT 5
