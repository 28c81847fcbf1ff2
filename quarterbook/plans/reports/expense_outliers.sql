-- uses: provider_totals
WITH medians AS (
    SELECT tax_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM provider_totals GROUP BY tax_id HAVING count(*) >= 8
), distances AS (
    SELECT *, abs(amount - median_amount)::DECIMAL(32, 2) AS distance
    FROM provider_totals JOIN medians USING (tax_id)
), deviations AS (
    SELECT tax_id, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS median_deviation
    FROM distances GROUP BY tax_id
)
SELECT tax_id, fiscal_year, fiscal_quarter, amount, median_amount, median_deviation
FROM distances JOIN deviations USING (tax_id)
WHERE distance > 10 * median_deviation
