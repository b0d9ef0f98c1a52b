SELECT
    country,
    count(*) AS customer_count,
    sum(order_count)::BIGINT AS order_count,
    sum(purchased) AS purchased,
    sum(paid) AS paid,
    sum(purchased - paid) AS outstanding
FROM ({{reports/customer_facts}})
GROUP BY ALL
