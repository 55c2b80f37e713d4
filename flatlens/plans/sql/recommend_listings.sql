SELECT
    profile_id, score_rank, profile_name, id, listing_id, district_clean, total_price,
    score_price, score_area, score_amenity, score_total
FROM ranked_candidates
WHERE offer_set = 'stored'
