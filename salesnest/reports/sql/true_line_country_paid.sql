WITH shares AS (
    SELECT
        product_line,
        country,
        line_value,
        paid::DOUBLE * line_value / sum(line_value) OVER (PARTITION BY customer_number) AS share
    FROM ({{reports/customer_lines}})
    JOIN products USING (product_code)
    JOIN ({{reports/customer_facts}}) USING (customer_number)
    WHERE line_value > 0
)
SELECT product_line, country, sum(line_value) AS purchased, sum(share) AS paid_share
FROM shares
GROUP BY ALL
