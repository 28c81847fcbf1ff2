-- uses: compare_to_period_mean
SELECT count(*) AS provider_count
FROM (
    SELECT tax_id FROM compare_to_period_mean
    WHERE is_above AND fiscal_year = 2025 AND fiscal_quarter <= 3
    GROUP BY tax_id
    HAVING count(*) >= 2
)
