SELECT order_number, count(*) AS document_count FROM order_docs GROUP BY ALL
