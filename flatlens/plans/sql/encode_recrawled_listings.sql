SELECT id, listing_id, COLUMNS('^z_|_index$'), 3 - list_count(hot) AS unseen_count
FROM judged_records
JOIN encoded_rows USING (origin, id)
WHERE issue_type IS NULL
