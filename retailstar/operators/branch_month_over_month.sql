-- Monthly revenue per store and growth over the calendar month before.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
m AS (SELECT branch_key, CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS month,
             sum(amount_sale_price) AS revenue
      FROM f WHERE branch_key IS NOT NULL GROUP BY 1, 2)
SELECT m.branch_key, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN m.revenue / p.revenue - 1 END AS growth
FROM m LEFT JOIN m p ON p.branch_key = m.branch_key AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
