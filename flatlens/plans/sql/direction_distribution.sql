SELECT direction_clean, count(*) AS listing_count FROM judged_listings GROUP BY direction_clean
