-- uses: provider_totals
SELECT state_code, fiscal_year, fiscal_quarter,
    (row_number() OVER (PARTITION BY state_code, step ORDER BY amount DESC, tax_id))::INTEGER AS rank_no,
    tax_id, legal_name, amount,
    (sum(amount) OVER (PARTITION BY state_code, step))::DECIMAL(32, 2) AS state_amount
FROM provider_totals LEFT JOIN (SELECT tax_id, legal_name FROM providers) USING (tax_id)
QUALIFY rank_no <= 5
