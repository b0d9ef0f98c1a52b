WITH margins AS (
    SELECT product_code, product_name, (price_each - buy_price) * 100 AS cents
    FROM order_details JOIN products USING (product_code)
)
SELECT product_code, product_name, sum(cents)::DOUBLE / (count(cents) * 100) AS marge_moy
FROM margins
GROUP BY ALL
ORDER BY marge_moy DESC NULLS LAST, product_code
LIMIT 10
