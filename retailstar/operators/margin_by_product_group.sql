-- Revenue, cost and gross margin per product group id of the product.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
g AS (SELECT id, min(name) AS name FROM ref_code WHERE code_set = 'product_group' GROUP BY id),
a AS (SELECT id_product_group AS product_group_id, count(*) AS lines,
             sum(amount_sale_price) AS revenue, sum(amount_cost_price) AS cost,
             sum(amount_sale_price - amount_cost_price) AS gross_margin,
             sum(CASE WHEN amount_cost_price IS NOT NULL THEN amount_sale_price END) AS base
      FROM f GROUP BY id_product_group)
SELECT a.product_group_id, g.name AS product_group_name, a.lines, a.revenue, a.cost, a.gross_margin,
       CASE WHEN a.base <> 0 THEN a.gross_margin / a.base END AS margin_ratio
FROM a LEFT JOIN g ON a.product_group_id = g.id
