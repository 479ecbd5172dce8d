-- What staged field profile returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT sf_fieldname, sort_order, count(*) AS records, count(*) FILTER (coalesce(fieldvalue, '') = '') AS absent,
  count(DISTINCT (magtemplates_id, row_id)) AS entities
FROM feed GROUP BY ALL
