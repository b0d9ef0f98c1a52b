WITH versions AS (
    SELECT d.order_number, document_id, order_date, customer_number, line_value
    FROM order_docs d JOIN ({{documents/order_doc_totals}}) USING (document_id)
    WHERE d.order_number IS NOT NULL
    UNION ALL
    SELECT order_number, NULL, order_date, customer_number, line_value
    FROM ({{migration/migrate_from_text_dump}})
), chosen AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY document_id DESC NULLS LAST) = 1
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) - count(document_id) AS flat_orders,
    count(document_id) AS document_orders,
    count(DISTINCT customer_number) AS customer_count,
    sum(line_value) AS line_value
FROM chosen
GROUP BY ALL
