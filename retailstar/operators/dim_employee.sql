-- Each employee with the name of their department.
SELECT e.id AS employee_key, e.name AS employee_name, dp.name AS department_name
FROM employee e
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'department') dp ON e.id_department = dp.id
