WITH numbered AS (
    SELECT tax_id, amount, fiscal_year::INTEGER * 10 + fiscal_quarter AS period_key,
        (amount * 100)::HUGEINT AS cents,
        count(*) OVER (PARTITION BY tax_id) AS fact_rows,
        row_number() OVER (
            PARTITION BY tax_id ORDER BY fiscal_year, fiscal_quarter, reg_id, expense_id
        ) AS place
    FROM expenses
    WHERE tax_id <> ''
)
SELECT tax_id, a.period_key AS first_period, a.amount AS first_amount,
    z.period_key AS last_period, z.amount AS last_amount, a.fact_rows,
    -- Cutting to three places first keeps the rounding to two exact.
    (((z.cents - a.cents) * 100000 // nullif(a.cents, 0))::DECIMAL(34, 0) * 0.001)::DECIMAL(32, 2)
        AS growth_pct
FROM numbered AS a JOIN numbered AS z USING (tax_id)
WHERE a.place = 1 AND z.place = z.fact_rows
