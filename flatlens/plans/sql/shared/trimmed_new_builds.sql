SELECT *
FROM valid_new_builds
QUALIFY price_rub BETWEEN quantile_cont(price_rub, 0.01) OVER () AND quantile_cont(price_rub, 0.99) OVER ()
