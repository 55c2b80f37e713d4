WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex
    FROM pages
),
digested AS (
    SELECT
        *,
        min(page_id) OVER (PARTITION BY hex) AS original,
        unhex(hex)::BIT::VARCHAR AS bits
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[place : place + 4])::INTEGER]
            FOR place IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM digested
