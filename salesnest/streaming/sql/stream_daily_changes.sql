WITH changes AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(changed_at) AS delay FROM order_changes
)
SELECT
    changed_at::DATE AS change_date,
    change_kind,
    count(*) AS change_count,
    count(*) FILTER (delay > 3600000000) AS late_count,
    max(delay) AS max_delay_micros
FROM changes
GROUP BY change_date, change_kind
