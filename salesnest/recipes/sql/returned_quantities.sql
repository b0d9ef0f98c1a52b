SELECT
    order_number,
    product_code,
    CASE WHEN quantity_ordered < 0 THEN -(quantity_ordered::BIGINT) END AS returned
FROM order_details
