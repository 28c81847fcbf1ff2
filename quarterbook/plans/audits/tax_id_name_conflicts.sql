SELECT tax_id, expenses.legal_name,
    min(fiscal_year::INTEGER * 10 + fiscal_quarter) AS first_period,
    max(fiscal_year::INTEGER * 10 + fiscal_quarter) AS last_period,
    count(*) AS fact_rows,
    count(*) OVER (PARTITION BY tax_id) AS name_count,
    coalesce(bool_or(expenses.legal_name = providers.legal_name), false) AS is_current
FROM expenses LEFT JOIN providers USING (tax_id)
WHERE tax_id IS NOT NULL
GROUP BY 1, 2
QUALIFY name_count > 1
