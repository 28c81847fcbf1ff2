WITH typed AS (
    SELECT *, regexp_replace(state_code, '[^A-Za-z]', '', 'g') AS letters, [
        try_cast(regexp_extract(text, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(22, 2))
        FOR text IN [total_amount, mean_amount, stddev_amount]
    ] AS figures
    FROM staged_summaries
), loadable AS (
    SELECT * FROM typed
    WHERE trim(legal_name, ' ') <> '' AND figures[1] IS NOT NULL
        AND (figures[2] IS NOT NULL OR coalesce(trim(mean_amount, ' '), '') = '')
        AND (figures[3] IS NOT NULL OR coalesce(trim(stddev_amount, ' '), '') = '')
)
SELECT trim(legal_name, ' ') AS legal_name,
    CASE WHEN trim(state_code, ' ') <> 'SEM_MATCH' AND length(letters) >= 2
        THEN upper(letters[1:2])
    END AS state_code,
    figures[1] AS total_amount, figures[2] AS mean_amount, figures[3] AS stddev_amount
FROM loadable
