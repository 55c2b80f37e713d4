SELECT
    *,
    count(*) OVER (PARTITION BY listing_id) AS version_count,
    min(crawled_at) OVER (PARTITION BY listing_id) AS first_crawled_at
FROM judged_records
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC, id DESC) = 1
