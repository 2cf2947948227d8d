SELECT
    changed_at::DATE AS change_date,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (change_type = 'withdraw') AS withdrawals,
    count(DISTINCT update_id) FILTER (change_type = 'upsert' AND NOT is_valid) AS invalid_upserts,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_updates,
    max(epoch_us(received_at) - epoch_us(changed_at)) / 1000000 AS max_delay_seconds
FROM judged_updates
GROUP BY ALL
