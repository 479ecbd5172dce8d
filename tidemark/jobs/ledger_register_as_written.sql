-- What ledger register as written returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT * FROM adoptions
UNION ALL
SELECT a.magtemplates_id, a.fieldvalue AS planning_choice, TIMESTAMP '2027-01-01 00:00:00' AS date_created
FROM (
  SELECT * FROM delta UNION ALL SELECT * FROM backfill UNION ALL SELECT * FROM init UNION ALL SELECT * FROM style) a
JOIN seasons s ON s.track_delta = 'Y' AND s.initial_data_loaded = 'N'
  AND s.year = a.season_year AND s.name = a.season_name
WHERE a.sf_fieldname = 'Planning_Choice__c'
