WITH totals (question, report, row_count, measure) AS (
    SELECT 1, 'doc_customers_without_orders', count(*), sum(0)::DOUBLE
    FROM ({{reports/doc_customers_without_orders}})
    UNION ALL
    SELECT 2, 'doc_employee_sales', count(*), sum(total_order_amount)::DOUBLE
    FROM ({{reports/doc_employee_sales}})
    UNION ALL
    SELECT 3, 'doc_office_sales', count(*), sum(total_order_amount)::DOUBLE
    FROM ({{reports/doc_office_sales}})
    UNION ALL
    SELECT 4, 'doc_product_sales', count(*), sum(total_quantity_ordered)::DOUBLE
    FROM ({{reports/doc_product_sales}})
    UNION ALL
    SELECT 5, 'doc_country_sales', count(*), sum(total_paid_amount)::DOUBLE
    FROM ({{reports/doc_country_sales}})
    UNION ALL
    SELECT 6, 'doc_line_country_orders', count(*), sum(number_of_orders)::DOUBLE
    FROM ({{reports/doc_line_country_orders}})
    UNION ALL
    SELECT 7, 'doc_line_country_paid', count(*), sum(total_paid_amount)::DOUBLE
    FROM ({{reports/doc_line_country_paid}})
    UNION ALL
    SELECT 8, 'doc_top_margin_products', count(*), sum(average_margin)::DOUBLE
    FROM ({{reports/doc_top_margin_products}})
    UNION ALL
    SELECT 9, 'doc_sales_at_loss', count(*), sum(price_each)::DOUBLE
    FROM ({{reports/doc_sales_at_loss}})
    UNION ALL
    SELECT 10, 'doc_overpaying_customers', count(*), sum(total_paid)::DOUBLE
    FROM ({{reports/doc_overpaying_customers}})
)
SELECT question, report, row_count, coalesce(measure, 0) AS measure_total FROM totals
