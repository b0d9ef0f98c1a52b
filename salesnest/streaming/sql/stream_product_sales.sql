FROM ({{reports/doc_product_sales}})
