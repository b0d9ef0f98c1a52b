SELECT e.*, (SELECT offices FROM offices WHERE office_code = e.office_code) AS office
FROM employees e
