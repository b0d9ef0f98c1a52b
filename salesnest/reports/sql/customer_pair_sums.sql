-- Per customer, the orders and the amount over all pairs of an order and a payment.
SELECT
    customer_number,
    country AS customer_country,
    sales_rep_employee_number AS employee_number,
    (SELECT count(*) FROM customer_orders WHERE customer_number = c.customer_number) AS order_count,
    (SELECT sum(amount) FROM customer_orders JOIN payments USING (customer_number)
     WHERE customer_number = c.customer_number) AS pair_amount
FROM customers c
