WITH labels AS (
    SELECT
        unnest(['furnishing', 'legal']) AS attribute,
        coalesce(unnest([furnishing_label, legal_label]), 'Không rõ') AS label
    FROM kept_listings
)
SELECT
    attribute,
    label,
    count(*) AS listing_count,
    100 * listing_count / sum(listing_count) OVER (PARTITION BY attribute) AS share_pct,
    row_number() OVER (PARTITION BY attribute ORDER BY listing_count DESC, label) AS count_rank
FROM labels
GROUP BY attribute, label
