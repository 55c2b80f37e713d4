-- Each delivered record once.
SELECT DISTINCT * FROM judged_rows WHERE origin = 'delivery'
