SELECT office_code, e.* EXCLUDE (office_code), city, country, territory
FROM employees e JOIN offices USING (office_code)
