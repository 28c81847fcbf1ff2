-- uses: parsed_lines
SELECT received_at::DATE AS arrival_day, count(*) AS line_count,
    count(DISTINCT source_file) AS file_count,
    count(*) FILTER (quarter_end IS NULL) AS undated_lines,
    count(*) FILTER (received_at::DATE - quarter_end > 90) AS late_lines
FROM (
    SELECT *, CASE WHEN fiscal_quarter BETWEEN 1 AND 4
        THEN make_date(fiscal_year, fiscal_quarter * 3, [31, 30, 30, 31][fiscal_quarter])
    END AS quarter_end
    FROM parsed_lines
)
GROUP BY 1
