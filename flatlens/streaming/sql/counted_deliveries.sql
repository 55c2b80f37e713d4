SELECT * FROM latest_deliveries WHERE issue_type IS NULL AND price_per_m2 IS NOT NULL
