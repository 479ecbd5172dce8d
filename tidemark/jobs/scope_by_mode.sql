-- What scope by mode returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT magtemplates_id, row_id, fields_id, fieldvalue, create_date, modified_date, mode FROM sc
