-- Recency, frequency and monetary scores 1 to 5 per customer.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, s.id_branch AS branch_key, s.id_employee AS employee_key, p.id AS product_key, si.quantity, p.cost_price, p.sale_price, si.quantity * p.cost_price AS amount_cost_price, si.quantity * p.sale_price AS amount_sale_price, s.sold_at FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
c AS (SELECT customer_key, max(CAST(timezone('UTC', sold_at) AS DATE)) AS last_date,
             count(DISTINCT sale_key) AS frequency, coalesce(sum(amount_sale_price), 0) AS monetary
      FROM f WHERE customer_key IS NOT NULL GROUP BY customer_key),
v AS (SELECT customer_key, CAST(date_diff('day', last_date, (SELECT max(last_date) FROM c)) AS INTEGER) AS recency_days,
             frequency, monetary FROM c),
n AS (SELECT count(*) AS n FROM v)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM v w WHERE w.recency_days > v.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM v w WHERE w.frequency < v.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM v w WHERE w.monetary < v.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM v
