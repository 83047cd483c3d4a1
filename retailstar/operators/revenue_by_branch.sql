-- Sales, lines, quantity, revenue and cost per store of the fact rows.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product)
SELECT f.branch_key, (SELECT b.name FROM branch b WHERE b.id = f.branch_key) AS branch_name,
       count(DISTINCT sale_key) AS sales, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       sum(amount_sale_price) AS revenue, sum(amount_cost_price) AS cost
FROM f GROUP BY f.branch_key
