SELECT customer_number, customer_name, paid, purchased, paid - purchased AS overpaid
FROM ({{reports/customer_facts}}) JOIN customers USING (customer_number)
WHERE paid > purchased
