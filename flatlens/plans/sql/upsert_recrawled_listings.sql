SELECT
    listing_id,
    id,
    CASE WHEN origin = 'export' THEN 'unchanged' WHEN was_stored THEN 'updated' ELSE 'inserted' END
        AS change_type,
    crawled_at, status, district, ward, area_m2, total_price
FROM latest_versions
