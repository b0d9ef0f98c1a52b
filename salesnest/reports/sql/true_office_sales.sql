SELECT
    office_code,
    city,
    o.country,
    count(customer_number) AS customer_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(purchased), 0) AS purchased,
    coalesce(sum(paid), 0) AS paid,
    coalesce(sum(purchased) FILTER (c.country <> o.country), 0) AS purchased_abroad
FROM offices o
LEFT JOIN employees USING (office_code)
LEFT JOIN ({{reports/customer_facts}}) c ON sales_rep_employee_number = employee_number
GROUP BY office_code, city, o.country
