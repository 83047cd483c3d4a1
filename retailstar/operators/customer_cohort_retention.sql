-- Share of each monthly cohort of new customers buying n months after their first month.
WITH f AS (SELECT s.id AS sale_key, s.id_customer AS customer_key, p.id AS product_key, si.quantity, si.quantity * p.sale_price AS amount_sale_price, s.sold_at FROM sale s JOIN sale_item si ON s.id = si.id_sale JOIN product p ON p.id = si.id_product),
a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS month
      FROM f WHERE customer_key IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY customer_key),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (customer_key) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
