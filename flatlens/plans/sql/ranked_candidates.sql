SELECT
    *,
    row_number() OVER (
        PARTITION BY offer_set, profile_id ORDER BY round(score_total, 9) DESC, listing_id, id
    ) AS score_rank
FROM scored_candidates
QUALIFY score_rank <= 5
