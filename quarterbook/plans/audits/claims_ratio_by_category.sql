-- uses: parsed_lines, registry_entries
WITH statements AS (
    SELECT filer, fiscal_year, fiscal_quarter,
        coalesce(sum(closing) FILTER (code = '41'), 0) AS claims,
        coalesce(sum(closing) FILTER (code = '31'), 0) AS premiums
    FROM parsed_lines
    WHERE code IN ('31', '41') AND filer IS NOT NULL AND fiscal_year IS NOT NULL
    GROUP BY ALL
), kinds AS (
    SELECT reg_id AS filer, first(category ORDER BY status <> 'ATIVA', category) AS kind
    FROM registry_entries WHERE origin = 'rows' AND category IS NOT NULL GROUP BY reg_id
)
SELECT coalesce(kind, 'NI') AS category, fiscal_year, fiscal_quarter, count(*) AS filers,
    sum(claims)::DECIMAL(32, 2) AS claims_amount, sum(premiums)::DECIMAL(32, 2) AS premium_amount,
    if(premium_amount > 0, claims_amount::DOUBLE / premium_amount::DOUBLE, NULL) AS claims_ratio,
    count(*) FILTER (claims > premiums) AS loss_making_filers
FROM statements LEFT JOIN kinds USING (filer)
GROUP BY 1, 2, 3
