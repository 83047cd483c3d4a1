-- Each district with its zone, city and state names.
SELECT d.id AS district_key, d.name AS district_name, z.name AS zone_name,
       c.name AS city_name, st.name AS state_name
FROM district d
JOIN city c ON d.id_city = c.id
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'state') st ON c.id_state = st.id
JOIN (SELECT id, name FROM ref_code WHERE code_set = 'zone') z ON d.id_zone = z.id
