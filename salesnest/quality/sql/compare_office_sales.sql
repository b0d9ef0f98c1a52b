SELECT
    office_code,
    nb_customers AS rel_customers,
    number_of_customers AS doc_customers,
    rel.customers_from_different_country AS rel_foreign,
    doc.customers_from_different_country AS doc_foreign,
    CASE
        WHEN rel_customers IS NULL THEN 'only_document'
        WHEN doc_customers IS NULL THEN 'only_relational'
        WHEN rel_foreign = doc_foreign THEN 'same'
        ELSE 'different'
    END AS verdict
FROM ({{reports/rel_office_sales}}) rel
FULL JOIN ({{reports/doc_office_sales}}) doc USING (office_code)
