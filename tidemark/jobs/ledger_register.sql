-- What ledger register returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT * FROM adoptions
UNION ALL
SELECT magtemplates_id, planning_choice, TIMESTAMP '2027-01-01 00:00:00' AS date_created FROM (
  SELECT DISTINCT magtemplates_id, planning_choice FROM af WHERE new_add_delete IN ('N', 'A') AND (planning_choice IS NOT NULL AND planning_choice <> '')
  EXCEPT SELECT magtemplates_id, planning_choice FROM adoptions)
