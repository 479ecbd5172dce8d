-- What watermark read returns, stated in DuckDB SQL over the input tables.
SELECT max(id) AS last_id, max(runtime) FILTER (WHERE id = (SELECT max(id) FROM run_log)) AS since FROM run_log
