-- Daily revenue per store with its running total.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
d AS (SELECT branch_key, CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, sum(amount_sale_price) AS revenue
      FROM f WHERE branch_key IS NOT NULL GROUP BY 1, 2)
SELECT branch_key, sale_date, revenue,
       sum(revenue) OVER (PARTITION BY branch_key ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
