-- uses: provider_totals
WITH spans AS (
    SELECT tax_id, min(step) AS first_step, max(step) AS last_step,
        if(status = 'ATIVA',
            (SELECT max(fiscal_year::INTEGER * 4 + fiscal_quarter) FROM expenses), max(step)
        ) AS due_step
    FROM provider_totals LEFT JOIN providers USING (tax_id)
    GROUP BY tax_id, status
), missing AS (
    SELECT *, (step - 1) // 4 * 10 + (step - 1) % 4 + 1 AS period_key,
        step - row_number() OVER (PARTITION BY tax_id ORDER BY step) AS run
    FROM (SELECT tax_id, last_step, unnest(generate_series(first_step, due_step)) AS step FROM spans)
    ANTI JOIN provider_totals USING (tax_id, step)
)
SELECT tax_id, min(period_key)::INTEGER AS gap_start, max(period_key)::INTEGER AS gap_end,
    count(*)::INTEGER AS missing_quarters, bool_or(step > last_step) AS is_open
FROM missing
GROUP BY tax_id, run
