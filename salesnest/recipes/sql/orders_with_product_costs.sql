SELECT
    document_id,
    product_codes AS codes,
    [{'product_code': p.product_code, 'buy_price': p.buy_price} FOR p IN matched_products] AS costs
FROM ({{recipes/order_product_codes}})
JOIN ({{documents/lookup_array_key_products}}) USING (document_id)
