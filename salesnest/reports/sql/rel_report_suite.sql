WITH totals (question, report, row_count, measure) AS (
    SELECT 1, 'rel_customers_without_orders', count(*), sum(0)::DOUBLE
    FROM ({{reports/rel_customers_without_orders}})
    UNION ALL
    SELECT 2, 'rel_employee_sales', count(*), sum(tt_amount)::DOUBLE
    FROM ({{reports/rel_employee_sales}})
    UNION ALL
    SELECT 3, 'rel_office_sales', count(*), sum(tt_amount)::DOUBLE
    FROM ({{reports/rel_office_sales}})
    UNION ALL
    SELECT 4, 'rel_product_sales', count(*), sum(tt_quantity)::DOUBLE
    FROM ({{reports/rel_product_sales}})
    UNION ALL
    SELECT 5, 'rel_country_sales', count(*), sum(total_paid_amount)::DOUBLE
    FROM ({{reports/rel_country_sales}})
    UNION ALL
    SELECT 6, 'rel_line_country_orders', count(*), sum(nb_orders)::DOUBLE
    FROM ({{reports/rel_line_country_orders}})
    UNION ALL
    SELECT 7, 'rel_line_country_paid', count(*), sum(total_amount)::DOUBLE
    FROM ({{reports/rel_line_country_paid}})
    UNION ALL
    SELECT 8, 'rel_top_margin_products', count(*), sum(marge_moy)::DOUBLE
    FROM ({{reports/rel_top_margin_products}})
    UNION ALL
    SELECT 9, 'rel_sales_at_loss', count(*), sum(price_each)::DOUBLE
    FROM ({{reports/rel_sales_at_loss}})
    UNION ALL
    SELECT 10, 'rel_overpaying_customers', count(*), sum(mt_tot_paye)::DOUBLE
    FROM ({{reports/rel_overpaying_customers}})
)
SELECT question, report, row_count, coalesce(measure, 0) AS measure_total FROM totals
