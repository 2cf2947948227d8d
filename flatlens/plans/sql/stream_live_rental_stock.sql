SELECT
    okrug, district,
    count(*) AS live_listings,
    avg(monthly_rent_rub) AS avg_monthly_rent_rub,
    max(changed_at) AS last_changed_at
FROM deciding_updates
WHERE change_type = 'upsert' AND is_valid AND okrug IS NOT NULL AND district IS NOT NULL
GROUP BY ALL
