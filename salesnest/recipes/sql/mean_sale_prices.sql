SELECT product_code, sum(price_each * 100)::DOUBLE / (count(price_each) * 100) AS mean_price
FROM order_details
GROUP BY ALL
