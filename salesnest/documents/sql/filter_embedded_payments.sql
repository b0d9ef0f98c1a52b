WITH trimmed AS (
    SELECT *, [payment FOR payment IN payments IF payment.payment_date >= order_date] AS kept
    FROM order_docs
)
SELECT
    document_id,
    order_number,
    order_date,
    kept AS payments,
    coalesce(len(trimmed.payments) - len(kept), 0) AS removed_count
FROM trimmed
