SELECT
    customer_number,
    count(*) AS order_count,
    max(d.payment_count) AS payment_count,
    sum(line_count)::BIGINT AS embedded_lines,
    sum(d.payment_count)::BIGINT AS embedded_payments,
    max(line_count + d.payment_count) AS largest_elements,
    first(order_number ORDER BY line_count DESC, order_number) AS largest_order_number
FROM ({{migration/migrate_from_text_dump}}) d
GROUP BY customer_number
