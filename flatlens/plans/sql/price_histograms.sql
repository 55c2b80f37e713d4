WITH scaled AS (
    SELECT 'millions' AS scale, price_per_m2 / 1e6 AS x FROM priced_listings
    UNION ALL
    SELECT 'log', ln(1 + price_per_m2) FROM priced_listings
),
ranges AS (
    SELECT
        scale,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS high,
        unnest(range(50)) AS bin_no
    FROM scaled
    GROUP BY scale
),
bins AS (
    SELECT
        scale,
        bin_no,
        low + bin_no * ((high - low) / 50) AS bin_low,
        low + (bin_no + 1) * ((high - low) / 50) AS bin_high
    FROM ranges
)
SELECT bins.*, count(*) FILTER (x >= bin_low AND (x < bin_high OR bin_no = 49)) AS listing_count
FROM bins
JOIN scaled USING (scale)
GROUP BY ALL
