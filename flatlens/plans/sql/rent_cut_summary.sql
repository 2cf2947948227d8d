SELECT
    okrug, district,
    count(*) AS withdrawn_offers,
    count(*) FILTER (rents[-1] < rents[1]) AS cut_offers,
    count(*) FILTER (rents[-1] > rents[1]) AS raised_offers,
    median(100 * (rents[1] - rents[-1]) / rents[1]) FILTER (rents[-1] < rents[1]) AS median_cut_pct,
    100 * cut_offers / withdrawn_offers AS cut_share_pct
FROM rental_offers
WHERE is_withdrawn AND rents[1] IS NOT NULL AND okrug IS NOT NULL AND district IS NOT NULL
GROUP BY okrug, district
