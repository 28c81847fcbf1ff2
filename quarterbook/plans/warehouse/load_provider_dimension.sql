-- uses: registry_providers, parsed_stage
SELECT * EXCLUDE (origin) FROM registry_providers WHERE origin = 'files'
UNION ALL
SELECT tax_digits, filer, trimmed_name, NULL, NULL, 'DESCONHECIDA'
FROM parsed_stage
WHERE length(tax_digits) = 14 AND trimmed_name IS NOT NULL
    AND tax_digits NOT IN (SELECT tax_id FROM registry_providers WHERE origin = 'files')
QUALIFY row_number() OVER (PARTITION BY tax_digits ORDER BY filer, trimmed_name) = 1
