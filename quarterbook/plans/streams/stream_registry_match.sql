-- uses: parsed_lines, registry_entries
SELECT filer AS reg_id, tax_id, registered_at, count(*) AS line_count,
    count(*) FILTER (received_at < registered_at) AS waited_lines,
    count(*) FILTER (tax_id IS NULL) AS pending_lines
FROM parsed_lines
LEFT JOIN (
    SELECT reg_id AS filer, tax_id, received_at AS registered_at
    FROM registry_entries
    WHERE origin = 'rows' AND length(tax_id) = 14
    QUALIFY row_number() OVER (PARTITION BY reg_id ORDER BY received_at, tax_id) = 1
) USING (filer)
WHERE filer IS NOT NULL
GROUP BY 1, 2, 3
