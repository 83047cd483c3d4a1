-- Revenue and distinct sales by district, city, state and in total, over the store dimension.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product), db AS (SELECT b.id AS branch_key, d.name AS district_name, c.name AS city_name, st.name AS state_name FROM branch b JOIN district d ON b.id_district = d.id JOIN city c ON d.id_city = c.id JOIN (SELECT id, name FROM ref_code WHERE code_set = 'state') st ON c.id_state = st.id JOIN (SELECT id, name FROM ref_code WHERE code_set = 'zone') z ON d.id_zone = z.id),
j AS (SELECT f.sale_key, f.amount_sale_price, db.state_name, db.city_name, db.district_name
      FROM f JOIN db ON f.branch_key = db.branch_key)
SELECT CAST(3 - grouping(district_name) - grouping(city_name) - grouping(state_name) AS INTEGER) AS level,
       state_name, city_name, district_name, sum(amount_sale_price) AS revenue,
       count(DISTINCT sale_key) AS sales
FROM j GROUP BY ROLLUP (state_name, city_name, district_name)
