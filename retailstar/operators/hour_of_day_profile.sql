-- Distinct sales and revenue by UTC weekday (1 = Monday) and hour.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product)
SELECT CAST(isodow(timezone('UTC', sold_at)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', sold_at)) AS INTEGER) AS hour,
       count(DISTINCT sale_key) AS sales, sum(amount_sale_price) AS revenue
FROM f GROUP BY 1, 2
