-- The winning row of each advert among the stored and the delivered ones.
SELECT *, bool_or(origin = 'export') OVER (PARTITION BY listing_id) AS was_stored
FROM judged_rows
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY crawled_at DESC, origin = 'delivery' DESC, id DESC
) = 1
