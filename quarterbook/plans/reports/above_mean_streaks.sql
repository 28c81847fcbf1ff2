-- uses: provider_totals
WITH flagged AS (
    SELECT *, count(*) OVER (PARTITION BY tax_id) AS filed,
        (amount * 100)::HUGEINT * count(*) OVER same_quarter
            > sum((amount * 100)::HUGEINT) OVER same_quarter AS is_above
    FROM provider_totals
    WINDOW same_quarter AS (PARTITION BY step)
), above AS (
    SELECT *, count(*) OVER (PARTITION BY tax_id) AS times,
        step - row_number() OVER (PARTITION BY tax_id ORDER BY step) AS run
    FROM flagged WHERE is_above
)
SELECT tax_id, filed::INTEGER AS quarters_filed, times::INTEGER AS quarters_above,
    count(*)::INTEGER AS streak_length, min(period_key) AS streak_start, max(period_key) AS streak_end
FROM above
GROUP BY tax_id, filed, times, run
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY count(*) DESC, min(period_key)) = 1
