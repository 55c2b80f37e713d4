SELECT * FROM district_amenity_counts
