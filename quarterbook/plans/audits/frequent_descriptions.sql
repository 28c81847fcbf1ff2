-- uses: parsed_lines
SELECT wording AS description, count(*) AS line_estimate, is_expense
FROM (SELECT trim(description, ' ') AS wording, is_expense FROM parsed_lines)
WHERE wording <> ''
GROUP BY wording, is_expense
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
