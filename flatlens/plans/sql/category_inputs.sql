-- The three categorical inputs of every stored or delivered row, one row each.
SELECT DISTINCT
    origin,
    id,
    unnest(range(3)) AS column_no,
    unnest(['district_clean', 'direction_clean', 'project_name']) AS source_column,
    coalesce(unnest([district_clean, direction_clean, project_name]), 'missing') AS value
FROM judged_rows
