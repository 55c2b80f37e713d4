WITH prices AS (
    SELECT
        bedrooms,
        price_per_m2 / 1e6 AS price,
        quantile_cont(price, 0.25) OVER (PARTITION BY bedrooms) AS q1,
        quantile_cont(price, 0.75) OVER (PARTITION BY bedrooms) AS q3,
        1.5 * (q3 - q1) + 1e-9 AS reach
    FROM priced_listings
    WHERE bedrooms BETWEEN 1 AND 4
)
SELECT
    bedrooms,
    count(*) AS listing_count,
    least(q1, min(price) FILTER (price >= q1 - reach)) AS whisker_low,
    q1,
    median(price) AS median,
    q3,
    greatest(q3, max(price) FILTER (price <= q3 + reach)) AS whisker_high
FROM prices
GROUP BY bedrooms, q1, q3
