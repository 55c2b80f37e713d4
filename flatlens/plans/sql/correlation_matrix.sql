WITH cells AS (
    UNPIVOT (
        SELECT
            id, area_m2, bedrooms, bathrooms, direction_code, balcony_code, furnishing_code,
            legal_code, total_price::DOUBLE AS total_price, price_per_m2
        FROM kept_listings
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME variable VALUE x
),
variables AS (
    SELECT unnest([
        'area_m2', 'bedrooms', 'bathrooms', 'direction_code', 'balcony_code', 'furnishing_code',
        'legal_code', 'total_price', 'price_per_m2'
    ]) AS variable
),
pairs AS (
    SELECT a.variable AS column_a, b.variable AS column_b, a.x, b.x AS y
    FROM cells a
    JOIN cells b USING (id)
    UNION ALL
    SELECT variable, unnest((SELECT list(variable) FROM variables)), NULL, NULL FROM variables
)
SELECT
    column_a,
    column_b,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b
