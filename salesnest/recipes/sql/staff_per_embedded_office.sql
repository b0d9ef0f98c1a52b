SELECT o.office_code, city, count(*) AS staff
FROM employees LEFT JOIN offices o USING (office_code)
GROUP BY o.office_code, city
