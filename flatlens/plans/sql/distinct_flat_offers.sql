WITH adverts AS (
    SELECT *
    FROM priced_listings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id ORDER BY posted_at DESC NULLS LAST, id DESC
    )
)
SELECT *
FROM adverts
QUALIFY district_clean IS NULL OR ward IS NULL OR bedrooms IS NULL OR 1 = row_number() OVER (
    PARTITION BY district_clean, ward, area_m2, bedrooms, total_price
    ORDER BY posted_at DESC NULLS LAST, id DESC
)
