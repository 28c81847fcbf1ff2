-- uses: provider_totals
WITH ranked AS (
    SELECT *, sum(amount) OVER (PARTITION BY state_code, step) AS market,
        sum(amount) OVER by_size AS reached, row_number() OVER by_size AS place
    FROM provider_totals
    WHERE amount > 0
    WINDOW by_size AS (PARTITION BY state_code, step ORDER BY amount DESC, tax_id)
)
SELECT state_code, fiscal_year, fiscal_quarter, count(*) AS provider_count,
    sum(amount)::DECIMAL(32, 2) AS total_amount,
    sum(pow(amount::DOUBLE / market::DOUBLE, 2)) AS concentration,
    max(amount::DOUBLE / market::DOUBLE) AS largest_share,
    min(place) FILTER (reached >= market - reached) AS providers_for_half
FROM ranked
GROUP BY ALL
