SELECT
    order_number,
    [
        {'event': 'ordered', 'day': order_date},
        {'event': 'required', 'day': required_date},
        {'event': 'shipped', 'day': shipped_date}
    ] AS milestones
FROM customer_orders
