SELECT
    posted_month,
    count(*) AS listing_count,
    posted_month IS NOT NULL
        AND row_number() OVER (ORDER BY posted_month IS NULL, listing_count DESC, posted_month) = 1
        AS is_busiest
FROM (SELECT strftime(posted_at, '%Y-%m') AS posted_month FROM kept_listings)
GROUP BY posted_month
