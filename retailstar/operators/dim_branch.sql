-- Each store with its district, zone, city and state names.
SELECT b.id AS branch_key, b.name AS branch_name, d.name AS district_name,
       z.name AS zone_name, c.name AS city_name, st.name AS state_name
FROM branch b
JOIN district d ON b.id_district = d.id
JOIN city c ON d.id_city = c.id
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'state') st ON c.id_state = st.id
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'zone') z ON d.id_zone = z.id
