-- uses: quarterly_expense_totals, registry_entries
WITH listed AS (
    SELECT reg_id, fiscal_year, fiscal_quarter, tax_id, legal_name, status, received_at,
        greatest(year(received_at) * 10 + quarter(received_at)
            - fiscal_year::INTEGER * 10 - fiscal_quarter, 0) AS delay
    FROM quarterly_expense_totals JOIN registry_entries USING (reg_id)
    WHERE origin = 'rows' AND legal_name IS NOT NULL AND length(tax_id) = 14
        AND received_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reg_id, fiscal_year, fiscal_quarter, tax_id
        ORDER BY delay, received_at DESC, status DESC, legal_name DESC
    ) = 1
)
SELECT reg_id, fiscal_year, fiscal_quarter, amount, tax_id, legal_name,
    CASE WHEN delay > 0 THEN 'later' WHEN status = 'ATIVA' THEN 'open' WHEN delay = 0 THEN 'closed'
    END AS holding
FROM quarterly_expense_totals LEFT JOIN listed USING (reg_id, fiscal_year, fiscal_quarter)
QUALIFY row_number() OVER (
    PARTITION BY reg_id, fiscal_year, fiscal_quarter
    ORDER BY list_position(['open', 'closed', 'later'], holding),
        CASE WHEN delay > 0 THEN received_at END, received_at DESC, tax_id DESC
) = 1
