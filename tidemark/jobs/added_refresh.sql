-- What added refresh returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT * FROM refresh
