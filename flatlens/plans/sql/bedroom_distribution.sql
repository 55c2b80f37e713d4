SELECT
    bedrooms,
    count(*) AS listing_count,
    100 * listing_count / sum(listing_count) OVER () AS share_pct
FROM kept_listings
WHERE bedrooms BETWEEN 1 AND 4
GROUP BY bedrooms
