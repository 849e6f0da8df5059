-- What game_results returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT DISTINCT game, winner, hometeamscore, awayteamscore FROM plays
