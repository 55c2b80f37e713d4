UNPIVOT (
    SELECT
        count(*) AS raw_rows,
        count(*) FILTER (issue_type = 'area_out_of_range') AS area_out_of_range,
        count(*) FILTER (issue_type = 'price_too_low') AS price_too_low,
        count(*) FILTER (issue_type = 'bedrooms_outlier') AS bedrooms_outlier,
        count(issue_type) AS logged_rows,
        count(*) - count(issue_type) AS kept_rows,
        count(total_price + area_m2) FILTER (issue_type IS NULL) AS priced_rows,
        count(*) - count(district_clean) AS missing_district
    FROM judged_listings
) ON COLUMNS(*) INTO NAME measure VALUE row_count
