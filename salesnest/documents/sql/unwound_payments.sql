-- Every element of every document's payments, with its place.
SELECT
    document_id,
    (generate_subscripts(payments, 1) - 1)::INTEGER AS payment_position,
    unnest(payments) AS payment
FROM order_docs
