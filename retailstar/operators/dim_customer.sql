-- Each customer with income, the production gender recode, marital status and geography.
SELECT sh.id AS customer_key, sh.name AS customer_name, sh.income,
       CASE WHEN sh.gender = 'F' THEN 'Masculino' ELSE 'Feminino' END AS gender,
       d.name AS district_name, ms.name AS marital_status, z.name AS zone_name,
       c.name AS city_name, st.name AS state_name
FROM shopper sh
JOIN district d ON sh.id_district = d.id
JOIN city c ON d.id_city = c.id
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'state') st ON c.id_state = st.id
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'zone') z ON d.id_zone = z.id
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'marital_status') ms ON sh.id_marital_status = ms.id
