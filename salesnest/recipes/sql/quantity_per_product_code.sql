SELECT product_code, sum(quantity_ordered)::BIGINT AS quantity FROM order_details GROUP BY ALL
