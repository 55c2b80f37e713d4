WITH with_bonus AS (
    SELECT *, if(cluster_id = preferred_cluster, 0.3, 0)::DOUBLE AS score_segment
    FROM scored_candidates
    JOIN assign_stored_segments USING (id, listing_id)
    WHERE offer_set = 'stored'
)
SELECT
    profile_id,
    row_number() OVER (
        PARTITION BY profile_id
        ORDER BY round(with_bonus.score_total + score_segment, 9) DESC, listing_id, id
    ) AS score_rank,
    id, listing_id, cluster_id, score_price, score_area, score_segment, score_amenity,
    with_bonus.score_total + score_segment AS score_total
FROM with_bonus
QUALIFY score_rank <= 5
