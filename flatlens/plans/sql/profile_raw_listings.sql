WITH present AS (
    SELECT column_name, count(*) AS cells, count(*) FILTER (text IN ('nan', '-nan')) AS nans
    FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM listings)
        ON COLUMNS(*) INTO NAME column_name VALUE text
    )
    GROUP BY column_name
),
layout AS (
    SELECT column_name, row_number() OVER () AS column_no, column_type FROM (DESCRIBE listings)
)
SELECT
    column_name,
    column_no,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    row_count,
    coalesce(cells - if(column_type = 'DOUBLE', nans, 0), 0) AS non_null_count,
    (20000 * (row_count - non_null_count) + row_count) // nullif(2 * row_count, 0) / 100
        AS missing_pct,
    row_number() OVER (ORDER BY non_null_count, column_no) AS missing_rank
FROM (SELECT *, (SELECT count(*) FROM listings) AS row_count FROM layout)
LEFT JOIN present USING (column_name)
