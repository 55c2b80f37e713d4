SELECT
    district_clean,
    ward,
    district_clean || '/' || ward AS location_label,
    row_number() OVER (ORDER BY district_clean, ward) AS pair_no,
    pair_no <= 100 AS in_first_batch,
    amenity_score
FROM (SELECT DISTINCT district_clean, ward FROM judged_listings)
LEFT JOIN ward_averages USING (district_clean, ward)
WHERE location_label IS NOT NULL
