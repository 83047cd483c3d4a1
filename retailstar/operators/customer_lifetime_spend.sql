-- Per customer: sales, lines, revenue, first and last purchase times.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product)
SELECT customer_key, count(DISTINCT sale_key) AS sales, count(*) AS lines,
       sum(amount_sale_price) AS revenue, min(sold_at) AS first_sale_at, max(sold_at) AS last_sale_at
FROM f WHERE customer_key IS NOT NULL GROUP BY customer_key
