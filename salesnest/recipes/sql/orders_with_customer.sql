SELECT
    document_id, customer_number, struct_pack(customer_number, customer_name, country) AS customer
FROM order_docs JOIN customers USING (customer_number)
