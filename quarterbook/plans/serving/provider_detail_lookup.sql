SELECT *, legal_name IS NOT NULL AS is_found
FROM (SELECT request_id, regexp_replace(tax_id, '\D', '', 'g') AS tax_id FROM lookup_requests)
LEFT JOIN providers USING (tax_id)
