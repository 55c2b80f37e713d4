WITH scaled AS (
    SELECT 'vnd' AS scale, price_per_m2 AS x FROM priced_listings
    UNION ALL
    SELECT 'log', ln(1 + price_per_m2) FROM priced_listings
    UNION ALL
    VALUES ('vnd', NULL), ('log', NULL)
)
SELECT
    scale,
    count(x) AS listing_count,
    avg(x) AS mean,
    stddev_samp(x) AS std_dev,
    min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1,
    median(x) AS median,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum,
    CASE WHEN count(x) > 2 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness
FROM scaled
GROUP BY scale
