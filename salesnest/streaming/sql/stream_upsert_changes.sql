SELECT
    order_number,
    change_id AS last_change_id,
    changed_at,
    change_kind = 'delete' AS is_deleted,
    if(is_deleted, NULL, customer_number) AS customer_number,
    if(is_deleted, NULL, order_date) AS order_date,
    if(is_deleted, NULL, required_date) AS required_date,
    if(is_deleted, NULL, shipped_date) AS shipped_date,
    if(is_deleted, NULL, status) AS status,
    if(is_deleted, NULL, comments) AS comments
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY change_id DESC) = 1
