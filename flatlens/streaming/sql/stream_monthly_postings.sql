SELECT
    strftime(posted_at, '%Y-%m') AS posted_month,
    district_clean,
    count(DISTINCT listing_id) AS listing_count
FROM judged_records
WHERE issue_type IS NULL AND posted_at IS NOT NULL AND district_clean IS NOT NULL
GROUP BY ALL
