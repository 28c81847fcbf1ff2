-- Search requests with their defaults filled in and their text normalised.
SELECT request_id, status AS wanted,
    coalesce(page_no, 1)::BIGINT AS page, coalesce(page_size, 10) AS size,
    lower(regexp_replace(coalesce(search_text, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS needle,
    page >= 1 AND size BETWEEN 1 AND 100 AND coalesce(status IN ('ATIVA', 'CANCELADA'), true)
        AS is_valid
FROM search_requests
