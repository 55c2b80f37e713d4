SELECT id, listing_id, price_per_m2, log_price, split, fold FROM modelled_listings
