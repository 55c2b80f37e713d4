SELECT profile_id, score_rank, id, listing_id, score_price, score_area, score_amenity, score_total
FROM ranked_candidates
WHERE offer_set = 'delivered'
