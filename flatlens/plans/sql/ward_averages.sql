SELECT
    district_clean,
    ward,
    avg(if(isnan(amenity_score), NULL, amenity_score)) AS amenity_score,
    avg(COLUMNS('_count$'))
FROM neighborhood_amenities
WHERE district_clean IS NOT NULL AND ward IS NOT NULL
GROUP BY district_clean, ward
