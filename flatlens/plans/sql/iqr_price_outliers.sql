WITH quartiles AS (
    SELECT
        *,
        quantile_cont(price_per_m2, 0.25) OVER () AS q1,
        quantile_cont(price_per_m2, 0.75) OVER () AS q3
    FROM priced_listings
)
SELECT
    id,
    listing_id,
    price_per_m2,
    if(price_per_m2 < q1, 'low', 'high') AS side,
    q1 - 1.5 * (q3 - q1) AS lower_limit,
    q3 + 1.5 * (q3 - q1) AS upper_limit
FROM quartiles
WHERE price_per_m2 NOT BETWEEN lower_limit AND upper_limit
