-- What season modes returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT id, year, name, shortname, mode FROM sm
