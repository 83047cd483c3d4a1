-- Per customer with two or more sales: longest and mean gap between purchases.
WITH s AS (SELECT DISTINCT id, id_customer, sold_at FROM sale WHERE id_customer IS NOT NULL),
g AS (SELECT id_customer, epoch_us(sold_at) - lag(epoch_us(sold_at)) OVER (PARTITION BY id_customer ORDER BY sold_at, id) AS gap FROM s)
SELECT id_customer AS customer_key, count(*) AS sales,
       CAST(floor(max(gap) / 1000000) AS BIGINT) AS max_gap_seconds,
       avg(gap) / 1000000.0 AS avg_gap_seconds
FROM g GROUP BY id_customer HAVING count(*) >= 2
