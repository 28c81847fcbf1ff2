-- uses: accepted_lines
SELECT filer AS reg_id, fiscal_year, fiscal_quarter,
    coalesce(sum(closing), 0)::DECIMAL(32, 2) AS amount
FROM accepted_lines
WHERE filer IS NOT NULL
GROUP BY 1, 2, 3
