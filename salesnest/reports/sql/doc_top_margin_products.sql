WITH margins AS (
    SELECT product_code, product_name, (price_each - buy_price) * 100 AS cents
    FROM ({{documents/unwound_lines}}) JOIN products USING (product_code)
)
SELECT product_code, product_name, sum(cents)::DOUBLE / (count(cents) * 100) AS average_margin
FROM margins
GROUP BY ALL
ORDER BY average_margin DESC NULLS LAST, product_code
LIMIT 10
