WITH per_cluster AS (
    SELECT profile_id, cluster_id, count(*) AS offers
    FROM scored_candidates
    JOIN assign_stored_segments USING (id)
    WHERE offer_set = 'stored'
    GROUP BY ALL
),
tallies AS (
    SELECT
        profile_id,
        preferred_cluster,
        coalesce(sum(offers), 0)::BIGINT AS candidate_count,
        coalesce(sum(offers) FILTER (cluster_id = preferred_cluster), 0)::BIGINT AS preferred_count,
        first(cluster_id ORDER BY offers DESC, cluster_id) AS fullest,
        max(offers) AS most
    FROM buyer_profiles
    LEFT JOIN per_cluster USING (profile_id)
    WHERE preferred_cluster IS NOT NULL
    GROUP BY ALL
),
price_ranges AS (
    SELECT cluster_id, min(total_price) AS segment_min_price, max(total_price) AS segment_max_price
    FROM kept_listings
    JOIN assign_stored_segments USING (id)
    GROUP BY ALL
)
SELECT
    profile_id, preferred_cluster, candidate_count, preferred_count,
    segment_min_price, segment_max_price,
    if(preferred_count = 0, fullest, NULL) AS suggested_cluster,
    if(preferred_count = 0, most, NULL) AS suggested_count
FROM tallies
LEFT JOIN price_ranges ON cluster_id = preferred_cluster
