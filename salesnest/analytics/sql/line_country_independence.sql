WITH cells AS (
    SELECT product_line, country, count(DISTINCT order_number) AS orders
    FROM ({{analytics/sold_lines}})
    WHERE product_line IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT country, unnest((SELECT list(DISTINCT product_line) FROM cells)) AS product_line
    FROM (SELECT DISTINCT country FROM cells)
), filled AS (
    SELECT
        product_line,
        country,
        coalesce(orders, 0) AS observed,
        sum(orders) OVER (PARTITION BY product_line) * sum(orders) OVER (PARTITION BY country)
            / sum(orders) OVER () AS expected
    FROM grid LEFT JOIN cells USING (product_line, country)
)
SELECT *, (observed - expected) / sqrt(expected) AS residual FROM filled
