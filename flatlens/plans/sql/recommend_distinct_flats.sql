SELECT
    profile_id, score_rank, id, listing_id, district_clean, ward, area_m2, total_price, score_total
FROM ranked_candidates
WHERE offer_set = 'distinct'
