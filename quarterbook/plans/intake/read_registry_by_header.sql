-- uses: registry_entries
WITH headers AS (
    SELECT file_name, [
        CASE
            WHEN upper(name) IN ('REGISTRO_OPERADORA', 'REGISTRO_ANS', 'REG_ANS', 'REGISTROANS') THEN 1
            WHEN upper(name) IN ('CNPJ', 'CNPJ_OPERADORA', 'CNPJ OPERADORA') THEN 2
            WHEN upper(name) IN ('RAZAO_SOCIAL', 'RAZAOSOCIAL', 'RAZÃO SOCIAL') THEN 3
            WHEN upper(name) = 'MODALIDADE' THEN 4
            WHEN upper(name) = 'UF' THEN 5
        END
        FOR name IN tidy
    ] AS roles
    FROM registry_entries
    WHERE line_no = 1
)
SELECT file_name, status,
    tidy[list_position(roles, 1)] AS reg_id,
    nullif(regexp_replace(tidy[list_position(roles, 2)], '\D', '', 'g'), '') AS tax_id,
    tidy[list_position(roles, 3)] AS legal_name,
    tidy[list_position(roles, 4)] AS category,
    tidy[list_position(roles, 5)] AS state_code
FROM registry_entries JOIN headers USING (file_name)
WHERE line_no > 1 AND list_contains(roles, 2)
