SELECT
    order_number,
    count(*) AS document_count,
    sum(line_count)::BIGINT AS embedded_lines,
    sum(payment_count)::BIGINT AS embedded_payments
FROM (
    FROM ({{documents/order_doc_totals}})
    UNION ALL BY NAME
    FROM ({{migration/migrate_from_text_dump}})
)
GROUP BY ALL
