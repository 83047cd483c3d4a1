-- Fact lines per measure issue.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product)
SELECT issue, lines FROM (
  SELECT 'quantity_null' AS issue, count(*) FILTER (WHERE quantity IS NULL) AS lines FROM f
  UNION ALL SELECT 'quantity_negative', count(*) FILTER (WHERE quantity < 0) FROM f
  UNION ALL SELECT 'quantity_zero', count(*) FILTER (WHERE quantity = 0) FROM f
  UNION ALL SELECT 'cost_null', count(*) FILTER (WHERE cost_price IS NULL) FROM f
  UNION ALL SELECT 'price_null', count(*) FILTER (WHERE sale_price IS NULL) FROM f
  UNION ALL SELECT 'cost_above_price', count(*) FILTER (WHERE cost_price > sale_price) FROM f)
