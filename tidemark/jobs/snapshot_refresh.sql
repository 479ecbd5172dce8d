-- What snapshot refresh returns, stated in DuckDB SQL over the input tables.
SELECT * FROM reporting
