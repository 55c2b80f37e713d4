SELECT
    profile_id,
    count(id) AS candidate_count,
    min(total_price) AS min_total_price,
    max(total_price) AS max_total_price,
    max(amenity_score) AS max_amenity_score
FROM buyer_profiles
LEFT JOIN (SELECT * FROM scored_candidates WHERE offer_set = 'stored') USING (profile_id)
GROUP BY profile_id
