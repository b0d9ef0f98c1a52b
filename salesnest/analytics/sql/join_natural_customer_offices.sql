SELECT country, city, c.* EXCLUDE (country, city), office_code, territory
FROM customers c JOIN offices USING (country, city)
