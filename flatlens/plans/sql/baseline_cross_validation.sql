WITH predictions AS (
    SELECT held_out, exp(median(log_price)) - 1 AS predicted_price
    FROM range(5) folds (held_out)
    LEFT JOIN modelled_listings ON fold <> held_out
    GROUP BY held_out
),
scores AS (
    SELECT
        'fold_' || held_out AS scope,
        count(id) AS row_count,
        avg(abs(price_per_m2 - predicted_price)) AS mae,
        sqrt(avg((price_per_m2 - predicted_price) ^ 2)) AS rmse,
        1 - rmse ^ 2 / nullif(var_pop(price_per_m2), 0) AS r2
    FROM predictions
    LEFT JOIN modelled_listings ON fold = held_out
    GROUP BY held_out
)
SELECT * FROM scores
UNION ALL
SELECT 'mean', sum(row_count)::BIGINT, avg(mae), avg(rmse), avg(r2) FROM scores
UNION ALL
SELECT 'std', sum(row_count)::BIGINT, stddev_pop(mae), stddev_pop(rmse), stddev_pop(r2) FROM scores
