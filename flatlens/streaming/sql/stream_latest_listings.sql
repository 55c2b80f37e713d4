SELECT listing_id, id, crawled_at, status, district, total_price, version_count, first_crawled_at
FROM latest_deliveries
