WITH members (leader, employee_number) AS (
    SELECT manager_number, employee_number FROM ({{analytics/management_chain}})
    UNION ALL
    SELECT employee_number, employee_number FROM employees
)
SELECT
    leader AS employee_number,
    count(*) AS team_size,
    sum(customer_count)::BIGINT AS customer_count,
    sum(order_count)::BIGINT AS order_count,
    sum(purchased) AS purchased
FROM members JOIN ({{reports/true_employee_sales}}) USING (employee_number)
GROUP BY leader
