WITH RECURSIVE walks AS (
    SELECT employee_number AS origin, [employee_number] AS met, reports_to FROM employees
    UNION ALL
    SELECT origin, list_append(met, employee_number), manager.reports_to
    FROM walks JOIN employees manager ON employee_number = walks.reports_to
    WHERE NOT list_contains(met, employee_number)
)
SELECT
    origin AS employee_number,
    met[-1] AS manager_number,
    (len(met) - 1)::INTEGER AS distance,
    reports_to IS NULL AS is_top
FROM walks
WHERE len(met) > 1
