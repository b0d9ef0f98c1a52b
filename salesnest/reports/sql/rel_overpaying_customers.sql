WITH pair_sums AS (
    SELECT customer_number, sum(amount) AS paid, sum(line_value) AS purchased
    FROM ({{reports/customer_lines}}) JOIN payments USING (customer_number)
    GROUP BY ALL
)
SELECT
    customer_number, customer_name, paid::DOUBLE AS mt_tot_paye, purchased::DOUBLE AS mt_tot_achats
FROM pair_sums JOIN customers USING (customer_number)
WHERE paid > purchased
ORDER BY customer_number
