-- Facts with their provider's state and category.
SELECT expenses.*, coalesce(state_code, 'NI') AS state_code, coalesce(category, 'NI') AS category
FROM expenses LEFT JOIN providers USING (tax_id)
