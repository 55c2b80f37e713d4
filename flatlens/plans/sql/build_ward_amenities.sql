WITH wards AS (
    SELECT DISTINCT coalesce(district_clean, 'Không rõ') AS district_clean, ward
    FROM judged_listings
    WHERE district IS NOT NULL AND ward IS NOT NULL
)
SELECT
    district_clean,
    ward,
    coalesce(COLUMNS('_count$'), 0),
    coalesce(amenity_score, 1) AS amenity_score
FROM wards
LEFT JOIN district_amenity_counts ON district = district_clean
