-- uses: accepted_lines
WITH versions AS (
    SELECT source_file, row_number() OVER (
        PARTITION BY regexp_replace(source_file, '(_reenvio)*(\.[^./]*)?$', '')
        ORDER BY min(received_at) DESC, source_file DESC
    ) AS age
    FROM parsed_lines
    WHERE source_file IN (SELECT source_file FROM accepted_lines)
    GROUP BY source_file
)
SELECT filer AS reg_id, fiscal_year, fiscal_quarter,
    coalesce(sum(closing) FILTER (age = 1), 0)::DECIMAL(32, 2) AS amount,
    coalesce(sum(closing) FILTER (age > 1), 0)::DECIMAL(32, 2) AS superseded_amount
FROM accepted_lines JOIN versions USING (source_file)
WHERE filer IS NOT NULL
GROUP BY 1, 2, 3
