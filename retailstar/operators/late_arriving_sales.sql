-- Sales whose time is more than one hour before that of a sale with a smaller id.
WITH s AS (SELECT DISTINCT id, sold_at FROM sale),
r AS (SELECT id, sold_at, max(sold_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM s)
SELECT id, sold_at, CAST(floor((epoch_us(prev_max) - epoch_us(sold_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE epoch_us(prev_max) - epoch_us(sold_at) > 3600000000
