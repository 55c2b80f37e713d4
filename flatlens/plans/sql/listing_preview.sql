WITH ends AS (
    (SELECT 'head' AS side, * FROM listings ORDER BY listing_id, id LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM listings ORDER BY listing_id DESC, id DESC LIMIT 5)
)
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY listing_id, id) AS row_no,
    id, listing_id, title, district, total_price, posted_at
FROM ends
