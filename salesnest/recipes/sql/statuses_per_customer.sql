SELECT customer_number, list_sort(list_distinct(list(status))) AS statuses
FROM customer_orders
GROUP BY ALL
