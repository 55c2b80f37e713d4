WITH stranded AS (
    SELECT *, coalesce(preferred_districts, []) AS districts
    FROM buyer_profiles
    JOIN profile_candidate_counts USING (profile_id)
    WHERE candidate_count = 0
)
SELECT
    profile_id,
    CASE
        WHEN coalesce(isnan(budget_vnd + target_bedrooms + target_area_m2), true) THEN 'incomplete'
        WHEN count(id) = 0 THEN 'district'
        WHEN bool_or(total_price BETWEEN 0.8 * budget_vnd AND 1.2 * budget_vnd) THEN 'bedrooms'
        ELSE 'budget'
    END AS reason,
    list_sort(list_distinct(
        list_filter(districts, lambda name: NOT list_contains(list(district_clean), name))
    )) AS unknown_districts
FROM stranded
LEFT JOIN priced_listings ON len(districts) = 0 OR list_contains(districts, district_clean)
GROUP BY profile_id, budget_vnd, target_bedrooms, target_area_m2, districts
