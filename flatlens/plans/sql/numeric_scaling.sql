WITH train AS (
    SELECT
        feature_index,
        feature_name,
        x,
        coalesce(median(x) OVER (PARTITION BY feature_name), 0) AS fill_value,
        coalesce(x, fill_value) AS filled
    FROM numeric_inputs
    JOIN modelled_listings USING (origin, id)
    WHERE split = 'train'
)
SELECT
    feature_index,
    feature_name,
    count(*) AS train_rows,
    count(*) - count(x) AS missing_count,
    fill_value,
    avg(filled) AS mean,
    if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
FROM train
GROUP BY feature_index, feature_name, fill_value
