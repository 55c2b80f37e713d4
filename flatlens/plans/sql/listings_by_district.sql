SELECT
    district_clean,
    count(*) AS listing_count,
    100 * listing_count / sum(listing_count) OVER () AS share_pct,
    row_number() OVER (ORDER BY listing_count DESC, district_clean) AS count_rank
FROM kept_listings
WHERE district_clean IS NOT NULL
GROUP BY district_clean
