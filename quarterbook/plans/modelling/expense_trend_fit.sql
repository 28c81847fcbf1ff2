-- uses: provider_totals
SELECT tax_id, count(*)::INTEGER AS periods_used, exp(regr_slope(rate, step)) AS growth_factor,
    exp(regr_intercept(rate, step) + regr_slope(rate, step) * max(step)) AS fitted_amount
FROM (SELECT *, ln(amount::DOUBLE / fiscal_quarter) AS rate FROM provider_totals WHERE amount > 0)
GROUP BY tax_id
HAVING count(*) >= 4
