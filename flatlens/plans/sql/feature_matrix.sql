SELECT id, listing_id, split, COLUMNS('^z_|_index$')
FROM modelled_listings
JOIN encoded_rows USING (origin, id)
