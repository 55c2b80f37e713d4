SELECT
    district_clean,
    count(*) AS ward_count,
    round(avg(amenity_score)::DECIMAL(30, 6), 2)::DOUBLE AS mean_score,
    row_number() OVER (ORDER BY mean_score DESC NULLS LAST, district_clean) AS score_rank
FROM ward_averages
GROUP BY district_clean
