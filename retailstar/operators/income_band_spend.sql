-- Customers and revenue per monthly income band of the customer dimension.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at, p.id_product_group, p.id_supplier FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product), dc AS (SELECT sh.id AS customer_key, sh.income, CASE WHEN sh.gender = 'F' THEN 'Masculino' ELSE 'Feminino' END AS gender, ms.name AS marital_status FROM shopper sh JOIN district d ON sh.id_district = d.id JOIN city c ON d.id_city = c.id JOIN (SELECT id, name FROM ref_code WHERE code_set = 'state') st ON c.id_state = st.id JOIN (SELECT id, name FROM ref_code WHERE code_set = 'zone') z ON d.id_zone = z.id JOIN (SELECT id, name FROM ref_code WHERE code_set = 'marital_status') ms ON sh.id_marital_status = ms.id),
j AS (SELECT dc.customer_key, f.amount_sale_price,
             CASE WHEN dc.income IS NULL THEN 'unknown' WHEN dc.income < 1000 THEN '0-1k'
                  WHEN dc.income < 3000 THEN '1k-3k' WHEN dc.income < 10000 THEN '3k-10k'
                  ELSE '10k+' END AS income_band
      FROM f JOIN dc ON f.customer_key = dc.customer_key)
SELECT income_band, count(DISTINCT customer_key) AS customers, sum(amount_sale_price) AS revenue,
       sum(amount_sale_price) / count(DISTINCT customer_key) AS revenue_per_customer
FROM j GROUP BY income_band
