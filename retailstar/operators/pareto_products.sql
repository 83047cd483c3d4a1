-- The top products by revenue until they make 80% of revenue.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
r AS (SELECT product_key, sum(amount_sale_price) AS revenue FROM f GROUP BY product_key HAVING sum(amount_sale_price) IS NOT NULL),
c AS (SELECT product_key, revenue,
             row_number() OVER (ORDER BY revenue DESC, product_key) AS rank,
             sum(revenue) OVER (ORDER BY revenue DESC, product_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(revenue) OVER () AS total
      FROM r)
SELECT CAST(rank AS BIGINT) AS rank, product_key, revenue, running / total AS cumulative_share
FROM c WHERE (running - revenue) / total < 0.8
