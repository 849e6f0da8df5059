-- What reject_report_by_file returns, stated in DuckDB SQL over the parsed lines and plays.
SELECT r.file_name, r.reason, r.n, t.lines, r.n / t.lines AS share
FROM (SELECT file_name, reason, count(*) AS n FROM lines WHERE NOT kept GROUP BY file_name, reason) r
JOIN (SELECT file_name, count(*) AS lines FROM lines GROUP BY file_name) t ON t.file_name = r.file_name
