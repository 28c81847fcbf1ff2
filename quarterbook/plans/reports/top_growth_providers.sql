-- uses: provider_first_last_growth
SELECT (row_number() OVER (ORDER BY growth_pct DESC, tax_id, legal_name))::INTEGER AS rank_no,
    tax_id, legal_name, first_period, last_period, first_amount, last_amount, growth_pct
FROM provider_first_last_growth JOIN (SELECT DISTINCT tax_id, legal_name FROM expenses) USING (tax_id)
WHERE first_amount <> 0
QUALIFY rank_no <= 5
