WITH prices AS (
    SELECT
        direction_clean,
        price_per_m2 / 1e6 AS price,
        quantile_cont(price, 0.25) OVER (PARTITION BY direction_clean) AS q1,
        quantile_cont(price, 0.75) OVER (PARTITION BY direction_clean) AS q3,
        1.5 * (q3 - q1) + 1e-9 AS reach
    FROM priced_listings
    WHERE direction_clean IS NOT NULL
)
SELECT
    direction_clean,
    count(*) AS listing_count,
    least(q1, min(price) FILTER (price >= q1 - reach)) AS whisker_low,
    q1,
    median(price) AS median,
    q3,
    greatest(q3, max(price) FILTER (price <= q3 + reach)) AS whisker_high,
    row_number() OVER (ORDER BY round(median, 6) DESC, direction_clean) AS price_rank
FROM prices
GROUP BY direction_clean, q1, q3
