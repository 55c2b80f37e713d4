SELECT
    grouping(district_clean) = 1 AS is_total,
    district_clean,
    count(*) AS listing_count,
    if(count(DISTINCT area_m2) > 1, regr_slope(total_price, area_m2), NULL) AS slope,
    if(slope IS NOT NULL, regr_intercept(total_price, area_m2), NULL) AS intercept,
    if(slope IS NOT NULL AND count(DISTINCT total_price) > 1, corr(total_price, area_m2) ^ 2, NULL)
        AS r2
FROM priced_listings
GROUP BY ROLLUP (district_clean)
HAVING is_total OR district_clean IS NOT NULL
