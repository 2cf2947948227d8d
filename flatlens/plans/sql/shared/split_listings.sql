SELECT
    *,
    if(price_rub IS NULL, 'rent', 'price') AS task,
    coalesce(price_rub, monthly_rent_rub) AS target_rub,
    if(('0x' || left(md5('42:' || id), 8))::BIGINT < 0.2 * 4294967296, 'holdout', 'train') AS split
FROM all_listings
