-- uses: provider_totals
SELECT providers.*, coalesce(quarters, []) AS history
FROM providers
LEFT JOIN (
    SELECT tax_id, list(struct_pack(fiscal_year, fiscal_quarter, amount) ORDER BY step) AS quarters
    FROM provider_totals GROUP BY tax_id
) USING (tax_id)
