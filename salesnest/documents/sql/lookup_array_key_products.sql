WITH matches AS (
    SELECT
        document_id,
        list(struct_pack(product_code, product_name, product_line, buy_price) ORDER BY product_code)
            AS found
    FROM (SELECT DISTINCT document_id, product_code FROM ({{documents/unwound_lines}}))
    JOIN products USING (product_code)
    GROUP BY document_id
)
SELECT document_id, order_number, coalesce(found, []) AS matched_products
FROM order_docs LEFT JOIN matches USING (document_id)
