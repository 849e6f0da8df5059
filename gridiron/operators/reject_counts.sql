-- What reject_counts returns, stated in DuckDB SQL over the parsed lines.
SELECT reason, count(*) AS n FROM lines WHERE NOT kept GROUP BY reason
