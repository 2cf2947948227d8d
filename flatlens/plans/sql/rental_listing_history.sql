WITH updates AS (
    SELECT *, lead(changed_at) OVER later AS valid_to, lead(change_type) OVER later AS ended_by,
           row_number() OVER later AS turn
    FROM (SELECT DISTINCT * FROM raw_updates WHERE change_type IN ('upsert', 'withdraw'))
    WINDOW later AS (PARTITION BY id ORDER BY changed_at, update_id)
)
SELECT listings.*, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from,
       updates.changed_at AS valid_to, updates.change_type AS ended_by
FROM (SELECT DISTINCT * FROM raw_rentals) AS listings LEFT JOIN updates ON updates.id = listings.id AND turn = 1
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, change_type, turn), changed_at AS valid_from
FROM updates
WHERE change_type = 'upsert'
