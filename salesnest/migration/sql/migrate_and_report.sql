WITH order_docs AS (
    SELECT order_number AS document_id, with_lines.*, payments
    FROM ({{migration/migrate_order_details}}) with_lines
    JOIN ({{migration/migrate_order_payments}}) USING (order_number)
)
FROM ({{reports/doc_report_suite}})
