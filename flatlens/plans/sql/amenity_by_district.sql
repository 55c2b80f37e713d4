WITH scores AS (
    SELECT district_clean, avg(amenity_score) AS mean_score
    FROM enriched_listings
    WHERE district_clean IS NOT NULL
    GROUP BY district_clean
)
SELECT
    district_clean,
    mean_score,
    row_number() OVER (ORDER BY round(mean_score, 6) DESC NULLS LAST, district_clean) AS score_rank,
    avg(school_count) AS mean_schools,
    avg(hospital_count) AS mean_hospitals,
    avg(supermarket_count) AS mean_supermarkets,
    avg(park_count) AS mean_parks,
    avg(bus_stops_count) AS mean_bus_stops
FROM scores
LEFT JOIN ward_averages USING (district_clean)
GROUP BY district_clean, mean_score
