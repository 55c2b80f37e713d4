SELECT
    crawled_at::DATE AS crawl_date,
    count(*) AS delivered_count,
    count(DISTINCT id) AS record_count,
    count(DISTINCT id) FILTER (db_updated_at > crawled_at + INTERVAL 24 HOURS) AS late_count,
    count(DISTINCT id) FILTER (issue_type = 'area_out_of_range') AS area_out_of_range,
    count(DISTINCT id) FILTER (issue_type = 'price_too_low') AS price_too_low,
    count(DISTINCT id) FILTER (issue_type = 'bedrooms_outlier') AS bedrooms_outlier,
    count(DISTINCT id) FILTER (issue_type IS NULL) AS kept_count,
    count(DISTINCT id) FILTER (district_clean IS NULL) AS missing_district
FROM judged_rows
WHERE origin = 'delivery'
GROUP BY crawl_date
