WITH scored AS (
    SELECT
        id, listing_id, total_price, area_m2, bedrooms,
        1 - abs(price_per_m2 - 3e9 / 65) / (3e9 / 65) AS score_price,
        1 - abs(area_m2 - 65) / 65 AS score_area,
        0::DOUBLE AS score_segment,
        0::DOUBLE AS score_amenity,
        score_price + score_area AS score_total
    FROM kept_listings
    WHERE total_price BETWEEN 2.4e9 AND 3.6e9 AND bedrooms BETWEEN 1 AND 3
)
SELECT
    row_number() OVER (ORDER BY round(score_total, 9) DESC NULLS LAST, listing_id, id)
        AS score_rank,
    *
FROM scored
QUALIFY score_rank <= 5
