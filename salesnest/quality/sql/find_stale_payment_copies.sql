WITH known AS (
    SELECT customer_number, count(*) AS known_payments
    FROM ({{documents/flatten_order_docs}})
    GROUP BY ALL
), documents AS (
    SELECT
        customer_number,
        known_payments,
        known_payments - coalesce(list_count(payments), 0) AS lacking
    FROM order_docs JOIN known USING (customer_number)
)
SELECT
    customer_number,
    known_payments,
    count(*) AS document_count,
    count(*) FILTER (lacking > 0) AS stale_documents,
    sum(lacking)::BIGINT AS missing_copies
FROM documents
GROUP BY customer_number, known_payments
HAVING stale_documents > 0
