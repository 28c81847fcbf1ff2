SELECT tax_id,
    row_number() OVER (PARTITION BY tax_id ORDER BY fiscal_year, fiscal_quarter, reg_id, expense_id)
        AS entry_no,
    fiscal_year, fiscal_quarter, amount, request_count
FROM expenses
JOIN (
    SELECT regexp_replace(tax_id, '\D', '', 'g') AS tax_id, count(*) AS request_count
    FROM lookup_requests GROUP BY 1
) USING (tax_id)
