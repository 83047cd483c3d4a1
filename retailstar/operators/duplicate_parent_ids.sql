-- Ids occurring more than once in a parent table, with copies and distinct versions.
SELECT 'ref_code' AS table_name, code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT code_set, id, name, count(*) AS n FROM ref_code GROUP BY ALL) GROUP BY code_set, id HAVING sum(n) >= 2
UNION ALL
SELECT 'city' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM city GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'district' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM district GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'branch' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM branch GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'provider' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM provider GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'product' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM product GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'shopper' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM shopper GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'employee' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM employee GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
UNION ALL
SELECT 'sale' AS table_name, CAST(NULL AS VARCHAR) AS code_set, id, sum(n) AS copies, count(*) AS versions FROM (SELECT *, count(*) AS n FROM sale GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
