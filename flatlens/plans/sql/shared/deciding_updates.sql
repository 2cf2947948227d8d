SELECT *
FROM judged_updates
WHERE change_type IN ('upsert', 'withdraw')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
