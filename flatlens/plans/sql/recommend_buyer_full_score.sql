WITH named AS (
    SELECT district_clean FROM listings_by_district WHERE count_rank <= 2
),
passing AS (
    SELECT
        id, listing_id, district_clean, ward, total_price, area_m2, bedrooms, amenity_score,
        cluster_id, price_per_m2, max(amenity_score) OVER () AS best_amenity
    FROM enriched_listings
    JOIN assign_stored_segments USING (id, listing_id)
    WHERE total_price BETWEEN 2.4e9 AND 3.6e9 AND bedrooms BETWEEN 1 AND 3
        AND (district_clean IN (SELECT * FROM named) OR NOT EXISTS (SELECT * FROM named))
),
scored AS (
    SELECT
        * EXCLUDE (price_per_m2, best_amenity),
        1 - abs(price_per_m2 - 3e9 / 65) / (3e9 / 65) AS score_price,
        1 - abs(area_m2 - 65) / 65 AS score_area,
        if(cluster_id = 0, 0.3, 0)::DOUBLE AS score_segment,
        coalesce(if(best_amenity > 0, 0.2 * amenity_score / best_amenity, 0), 0) AS score_amenity,
        score_price + score_area + score_segment + score_amenity AS score_total
    FROM passing
)
SELECT row_number() OVER (ORDER BY round(score_total, 9) DESC, listing_id, id) AS score_rank, *
FROM scored
QUALIFY score_rank <= 5
