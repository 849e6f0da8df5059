-- What salary_parse_issues returns, stated in DuckDB SQL over the typed salaries.
SELECT file_name, line_no, value,
       list_filter([CASE WHEN n_fields <> 5 THEN 'fields' END, CASE WHEN salary IS NULL THEN 'salary' END,
                    CASE WHEN year IS NULL THEN 'year' END,
                    CASE WHEN pos IS NULL OR pos NOT IN ('QB', 'RB', 'WR', 'TE', 'K', 'P', 'LS', 'LB', 'CB', 'S', 'DE', 'DT', 'OL') THEN 'pos' END],
                   lambda x: x IS NOT NULL) AS issues
FROM salaries
WHERE n_fields <> 5 OR salary IS NULL OR year IS NULL OR pos IS NULL
   OR pos NOT IN ('QB', 'RB', 'WR', 'TE', 'K', 'P', 'LS', 'LB', 'CB', 'S', 'DE', 'DT', 'OL')
