-- What late_arrivals returns, stated in DuckDB SQL over the parsed lines and plays.
SELECT game, min(file_time) AS first_time, max(file_time) AS last_time,
       count(*) FILTER (WHERE file_time > first_t) AS late_lines,
       CAST(floor((epoch_us(max(file_time)) - epoch_us(min(file_time))) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT *, min(file_time) OVER (PARTITION BY game) AS first_t FROM lines WHERE kept) k
GROUP BY game HAVING count(DISTINCT file_time) > 1
