WITH predictions AS (
    SELECT
        unnest([true, false]) AS log_target,
        count(*) AS train_rows,
        unnest([exp(median(log_price)) - 1, median(price_per_m2)]) AS predicted_price
    FROM modelled_listings
    WHERE split = 'train'
)
SELECT
    log_target,
    train_rows,
    count(id) AS test_rows,
    predicted_price,
    avg(abs(price_per_m2 - predicted_price)) AS mae,
    sqrt(avg((price_per_m2 - predicted_price) ^ 2)) AS rmse,
    1 - rmse ^ 2 / nullif(var_pop(price_per_m2), 0) AS r2
FROM predictions
LEFT JOIN modelled_listings ON split = 'test'
GROUP BY log_target, train_rows, predicted_price
