-- uses: registry_entries
SELECT file_name, status, reg_id, tax_id, legal_name, category, state_code
FROM registry_entries
WHERE origin = 'files' AND trim(fields[2], ' ') <> ''
    AND NOT (starts_with(fields[2], 'CNPJ') OR starts_with(fields[2], 'Cnpj'))
    AND NOT (starts_with(fields[1], 'REGISTRO_OPERADORA') OR starts_with(fields[1], 'Registro_ANS'))
