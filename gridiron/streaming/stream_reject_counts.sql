-- What stream_reject_counts returns once every landed file is read, stated in DuckDB SQL.
SELECT reason, count(*) AS n FROM lines WHERE NOT kept GROUP BY reason
