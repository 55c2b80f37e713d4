SELECT
    grouping(district) = 1 AS is_total,
    district,
    district_clean,
    count(*) AS row_count,
    count(DISTINCT district) AS spelling_count,
    min(direction_code) AS min_direction,
    max(direction_code) AS max_direction,
    min(area_m2) AS min_area_m2,
    max(area_m2) AS max_area_m2
FROM judged_listings
GROUP BY GROUPING SETS ((district, district_clean), ())
