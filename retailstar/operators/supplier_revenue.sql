-- Revenue, lines and distinct products sold per supplier id.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product)
SELECT f.id_supplier AS supplier_id, min(pv.name) AS supplier_name,
       count(DISTINCT f.product_key) AS products_sold, count(*) AS lines,
       sum(f.amount_sale_price) AS revenue
FROM f LEFT JOIN provider pv ON f.id_supplier = pv.id
GROUP BY f.id_supplier
