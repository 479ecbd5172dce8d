-- What missed edits returns, stated in DuckDB SQL over the steps in run_steps.sql.
WITH runs AS (SELECT runtime, lag(runtime) OVER (ORDER BY id) AS before FROM run_log)
SELECT c.magtemplates_id, c.row_id, c.fields_id, c.fieldvalue, c.create_date, c.modified_date
FROM sc c SEMI JOIN field_map f ON f.fields_id = c.fields_id
WHERE c.mode = 'delta' AND c.modified_date <= (SELECT since FROM wm) AND NOT EXISTS (
  SELECT 1 FROM runs r WHERE c.create_date <= r.runtime AND c.modified_date <= r.runtime AND (r.before IS NULL OR c.modified_date > r.before))
