WITH by_day AS (
    SELECT okrug, days, count(*) FILTER (is_withdrawn) AS withdrawn, count(*) FILTER (NOT is_withdrawn) AS still_open,
           (sum(count(*)) OVER (PARTITION BY okrug ORDER BY days DESC))::BIGINT AS at_risk
    FROM rental_offers
    WHERE okrug IS NOT NULL
    GROUP BY okrug, days
)
SELECT *, 100 * product(1 - withdrawn / at_risk) OVER (PARTITION BY okrug ORDER BY days) AS still_offered_pct
FROM by_day
