SELECT
    document_id,
    list_concat(
        coalesce(line_values, []),
        coalesce([-payment.amount FOR payment IN payments], [])
    ) AS entries
FROM order_docs JOIN ({{recipes/document_line_values}}) USING (document_id)
