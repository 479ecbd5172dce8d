-- What changed cells returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT * FROM cells WHERE modified_date IS NOT NULL
  AND ((SELECT since FROM wm) IS NULL OR modified_date > (SELECT since FROM wm)) AND modified_date <= TIMESTAMP '2027-01-01 00:00:00'
