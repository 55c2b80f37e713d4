WITH centers AS (
    SELECT cluster_id, list((x - mean) / scale ORDER BY feature_index) AS center
    FROM (UNPIVOT segment_centers ON COLUMNS(* EXCLUDE (cluster_id)) INTO NAME feature_name VALUE x)
    JOIN numeric_scaling USING (feature_name)
    GROUP BY cluster_id
),
options AS (
    SELECT id, listing_id, split, z, unnest((SELECT list(centers) FROM centers)) AS option
    FROM modelled_listings
    JOIN encoded_rows USING (origin, id)
)
SELECT id, listing_id, split, option.cluster_id, list_distance(z, option.center) AS distance
FROM options
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, option.cluster_id) = 1
