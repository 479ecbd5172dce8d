-- What article resolution returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT DISTINCT a.magtemplates_id, a.row_id, a.fieldvalue AS choice, cam.article
FROM anchors a JOIN cam ON cam.choice = a.fieldvalue WHERE (a.fieldvalue IS NOT NULL AND a.fieldvalue <> '')
