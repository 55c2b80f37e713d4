SELECT * FROM judged_rows WHERE origin = 'export'
