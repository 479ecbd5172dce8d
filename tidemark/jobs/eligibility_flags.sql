-- What eligibility flags returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT e.magtemplates_id, e.row_id, e.mode,
  bool_or(e.fields_id = 6 AND (e.fieldvalue IS NOT NULL AND e.fieldvalue <> '')) AS has_generic,
  bool_or(e.fields_id IN (184, 185, 186) AND (e.fieldvalue IS NOT NULL AND e.fieldvalue <> '')) AS has_date,
  bool_or(e.fields_id = 3 AND (e.fieldvalue IS NOT NULL AND e.fieldvalue <> '')) AS has_choice,
  bool_or((e.mode = 'delta' AND (e.magtemplates_id, e.row_id) IN (SELECT * FROM match_delta))
       OR (e.mode = 'initial' AND (e.magtemplates_id, e.row_id) IN (SELECT * FROM match_initial))) AS colour_match,
  bool_or((e.magtemplates_id, e.row_id) IN (SELECT * FROM snapc)) AS snapshot_colour
FROM sc e GROUP BY e.magtemplates_id, e.row_id, e.mode
