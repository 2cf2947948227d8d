WITH updates AS (
    SELECT *, count(*) FILTER (change_type = 'withdraw') OVER earlier AS offer, max(changed_at) OVER () AS feed_end
    FROM (SELECT DISTINCT * FROM judged_updates WHERE change_type IN ('upsert', 'withdraw'))
    WINDOW earlier AS (PARTITION BY id ORDER BY changed_at, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    first(okrug ORDER BY changed_at, update_id) AS okrug,
    first(district ORDER BY changed_at, update_id) AS district,
    bool_or(change_type = 'withdraw') AS is_withdrawn,
    date_sub('day', min(changed_at), if(is_withdrawn, max(changed_at), max(feed_end))) AS days,
    list(monthly_rent_rub ORDER BY changed_at, update_id) FILTER (change_type = 'upsert' AND is_valid) AS rents
FROM updates
WHERE offer > 0 OR id NOT IN (SELECT id FROM raw_rentals)
GROUP BY id, offer
HAVING bool_or(change_type = 'upsert')
