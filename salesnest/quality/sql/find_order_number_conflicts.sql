SELECT
    order_number,
    count(*) OVER (PARTITION BY order_number) AS document_count,
    document_id,
    [name FOR name IN [
        if(o.customer_number IS DISTINCT FROM d.customer_number, 'customer_number', NULL),
        if(o.order_date IS DISTINCT FROM d.order_date, 'order_date', NULL),
        if(o.required_date IS DISTINCT FROM d.required_date, 'required_date', NULL),
        if(o.shipped_date IS DISTINCT FROM d.shipped_date, 'shipped_date', NULL),
        if(o.status IS DISTINCT FROM d.status, 'status', NULL),
        if(o.comments IS DISTINCT FROM d.comments, 'comments', NULL)
    ] IF name IS NOT NULL] AS differing_columns
FROM customer_orders o JOIN order_docs d USING (order_number)
QUALIFY document_id = max(document_id) OVER (PARTITION BY order_number)
