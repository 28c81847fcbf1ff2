-- uses: provider_first_last_growth
SELECT * FROM provider_first_last_growth
