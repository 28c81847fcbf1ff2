-- uses: search_matches
SELECT request_id, is_valid, if(is_valid, coalesce(found, 0), NULL) AS total_matches,
    (total_matches + size - 1) // nullif(size, 0) AS page_count
FROM searches
LEFT JOIN (SELECT request_id, count(*) AS found FROM search_matches GROUP BY ALL) USING (request_id)
