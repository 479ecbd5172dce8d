-- What season promotion returns, stated in DuckDB SQL over the input tables.
SELECT id, year, name, shortname, track_delta,
  CASE WHEN track_delta = 'Y' AND initial_data_loaded = 'N' THEN 'Y' ELSE initial_data_loaded END AS initial_data_loaded
FROM seasons
