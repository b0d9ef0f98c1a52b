SELECT
    *,
    (SELECT struct_pack(customer_number, customer_name, country) FROM customers
     WHERE customer_number = p.customer_number) AS payer
FROM payments p
