WITH lost (source_table, lost_key, worth) AS (
    SELECT 'order_details', order_number::VARCHAR, quantity_ordered::DECIMAL(20) * price_each
    FROM order_details ANTI JOIN customer_orders USING (order_number)
    UNION ALL
    SELECT 'payments', customer_number::VARCHAR, amount
    FROM payments ANTI JOIN customer_orders USING (customer_number)
    UNION ALL
    SELECT 'offices', office_code, 0 FROM offices ANTI JOIN employees USING (office_code)
)
SELECT source_table, lost_key, count(*) AS lost_rows, coalesce(sum(worth), 0) AS lost_amount
FROM lost
GROUP BY ALL
