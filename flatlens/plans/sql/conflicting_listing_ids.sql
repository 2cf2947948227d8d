SELECT
    dataset, id, sum(copies)::BIGINT AS raw_rows, count(*) AS versions,
    min(price) AS min_amount_rub, max(price) AS max_amount_rub
FROM listing_versions
GROUP BY dataset, id
HAVING versions > 1
