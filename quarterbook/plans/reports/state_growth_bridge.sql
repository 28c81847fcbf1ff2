-- uses: provider_totals
WITH paired AS (
    SELECT state_code, step, now, ago
    FROM (SELECT tax_id, state_code, step, amount AS now FROM provider_totals)
    FULL JOIN (SELECT tax_id, state_code, step + 4 AS step, amount AS ago FROM provider_totals)
        USING (tax_id, state_code, step)
)
SELECT state_code, fiscal_year, fiscal_quarter,
    count(*) FILTER (ago IS NULL) AS entered,
    count(*) FILTER (now IS NULL) AS exited,
    count(*) FILTER (now IS NOT NULL AND ago IS NOT NULL) AS continued,
    coalesce(sum(ago), 0)::DECIMAL(32, 2) AS previous_amount,
    coalesce(sum(now), 0)::DECIMAL(32, 2) AS current_amount,
    coalesce(sum(now) FILTER (ago IS NULL), 0)::DECIMAL(32, 2) AS entered_amount,
    coalesce(sum(ago) FILTER (now IS NULL), 0)::DECIMAL(32, 2) AS exited_amount,
    coalesce(sum(now - ago), 0)::DECIMAL(32, 2) AS continued_change
FROM paired JOIN (SELECT DISTINCT step, fiscal_year, fiscal_quarter FROM provider_totals) USING (step)
WHERE step - 4 IN (SELECT step FROM provider_totals)
GROUP BY 1, 2, 3
