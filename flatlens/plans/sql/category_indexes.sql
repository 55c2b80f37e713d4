SELECT
    source_column,
    value,
    count(*) AS train_rows,
    if(train_rows >= 10, value, NULL) AS category,
    8 + dense_rank() OVER (ORDER BY column_no, category NULLS LAST) AS feature_index
FROM category_inputs
JOIN modelled_listings USING (origin, id)
WHERE split = 'train'
GROUP BY column_no, source_column, value
