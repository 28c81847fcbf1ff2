-- uses: searches
-- Every valid request tested against every provider.
SELECT * FROM searches
JOIN providers ON contains(lower(tax_id), needle) OR contains(lower(legal_name), needle)
WHERE is_valid AND (wanted IS NULL OR wanted = status)
