-- Revenue and distinct sales per state of the sale's store.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
st AS (SELECT id, min(name) AS name FROM ref_code WHERE code_set = 'state' GROUP BY id),
bs AS (SELECT b.id AS branch_key, st.id AS state_id, st.name AS state_name
       FROM branch b LEFT JOIN district d ON b.id_district = d.id
       LEFT JOIN city c ON d.id_city = c.id LEFT JOIN st ON c.id_state = st.id)
SELECT bs.state_id, min(bs.state_name) AS state_name, count(DISTINCT f.sale_key) AS sales,
       sum(f.amount_sale_price) AS revenue
FROM f LEFT JOIN bs ON f.branch_key = bs.branch_key
GROUP BY bs.state_id
