-- Number of sales per count of fact lines.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
b AS (SELECT sale_key, count(*) AS lines_per_sale FROM f GROUP BY sale_key)
SELECT lines_per_sale, count(*) AS sales FROM b GROUP BY lines_per_sale
