SELECT DISTINCT *, NULL::BIGINT AS update_id FROM raw_rentals ANTI JOIN deciding_updates USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, change_type, is_valid) FROM deciding_updates WHERE change_type = 'upsert'
