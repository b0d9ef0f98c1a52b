SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS document_count,
    sum(line_count)::BIGINT AS embedded_lines,
    sum(payment_count)::BIGINT AS embedded_payments,
    sum(line_value) AS line_value
FROM ({{migration/migrate_from_text_dump}})
GROUP BY ALL
