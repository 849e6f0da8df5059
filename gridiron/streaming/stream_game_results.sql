-- What stream_game_results returns once every landed file is read, stated in DuckDB SQL.
SELECT DISTINCT game, winner, hometeamscore, awayteamscore FROM plays
