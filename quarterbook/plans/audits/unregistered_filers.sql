-- uses: parsed_lines
SELECT filer AS reg_id, count(*) AS line_count, count(DISTINCT source_file) AS file_count,
    coalesce(sum(closing), 0)::DECIMAL(32, 2) AS amount, max(received_at) AS last_received_at
FROM parsed_lines ANTI JOIN (SELECT trim(reg_id, ' ') AS filer FROM registry_rows) USING (filer)
WHERE is_expense AND filer IS NOT NULL
GROUP BY filer
