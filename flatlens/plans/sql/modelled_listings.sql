SELECT
    *,
    ln(1 + price_per_m2) AS log_price,
    ('0x' || md5('42:' || listing_id)[:8])::BIGINT AS draw,
    if(draw < 0.2 * 2 ^ 32, 'test', 'train') AS split,
    if(split = 'train', draw % 5, NULL) AS fold
FROM priced_listings
