SELECT
    feature_index, feature_name, feature_name AS source_column, 'numeric' AS kind,
    NULL::VARCHAR AS category, train_rows
FROM numeric_scaling
UNION ALL
SELECT
    feature_index,
    source_column || '_' || coalesce(category, 'infrequent'),
    source_column,
    if(category IS NULL, 'infrequent', 'frequent'),
    category,
    sum(train_rows)::BIGINT
FROM category_indexes
GROUP BY ALL
