WITH code AS (SELECT code_set, id, min(name) AS name FROM ref_code GROUP BY ALL),
s AS (SELECT DISTINCT id, sold_at, id_customer, id_branch, id_employee FROM sale),
c AS (SELECT id, min(CASE gender WHEN 'F' THEN 'Feminino' WHEN 'M' THEN 'Masculino' END) AS gender FROM shopper GROUP BY id)
SELECT i.id_sale AS sale_key, i.id_product AS product_key, i.quantity, s.sold_at,
       s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key,
       p.name AS product_name, pg.name AS product_group_name, v.name AS supplier_name,
       i.quantity * p.cost_price AS amount_cost_price, i.quantity * p.sale_price AS amount_sale_price,
       b.name AS branch_name, ci.name AS city_name, st.name AS state_name, de.name AS department_name, c.gender
FROM sale_item i
LEFT JOIN s ON s.id = i.id_sale
LEFT JOIN product p ON p.id = i.id_product
LEFT JOIN code pg ON pg.code_set = 'product_group' AND pg.id = p.id_product_group
LEFT JOIN provider v ON v.id = p.id_supplier
LEFT JOIN branch b ON b.id = s.id_branch
LEFT JOIN district d ON d.id = b.id_district
LEFT JOIN city ci ON ci.id = d.id_city
LEFT JOIN code st ON st.code_set = 'state' AND st.id = ci.id_state
LEFT JOIN employee e ON e.id = s.id_employee
LEFT JOIN code de ON de.code_set = 'department' AND de.id = e.id_department
LEFT JOIN c ON c.id = s.id_customer
