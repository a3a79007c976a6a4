WITH hashed AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           row_number() OVER equal = 1 AS is_first, first(page_id) OVER equal AS first_id
    FROM (SELECT *, ifnull(html, '') AS payload FROM pages)
    WINDOW equal AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)],
                       '') AS payload_digest,
       if(is_first, 'response', 'revisit') AS record_type, if(is_first, NULL, first_id) AS refers_to
FROM hashed
