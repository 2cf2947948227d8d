WITH trained AS (
    SELECT task, count(*) AS train_rows, median(target_rub) AS prediction_rub
    FROM holdout_split
    WHERE split = 'train'
    GROUP BY task
)
SELECT
    task, train_rows, count(*) AS holdout_rows, prediction_rub,
    avg(abs(target_rub - prediction_rub)) AS mae_rub,
    sqrt(avg((target_rub - prediction_rub) ** 2)) AS rmse_rub,
    1 - avg((target_rub - prediction_rub) ** 2) / nullif(var_pop(target_rub), 0) AS r2,
    100 * avg(abs(target_rub - prediction_rub) / target_rub) AS mape_pct
FROM holdout_split JOIN trained USING (task)
WHERE split = 'holdout'
GROUP BY task, train_rows, prediction_rub
