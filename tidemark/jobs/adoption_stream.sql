-- What the adoption stream ends with, stated in DuckDB SQL over the input tables.
WITH choices AS (
  SELECT magtemplates_id, row_id, fieldvalue AS planning_choice FROM cells WHERE fields_id = 3
  QUALIFY row_number() OVER (PARTITION BY magtemplates_id, row_id
    ORDER BY modified_date DESC NULLS LAST, create_date DESC, fieldvalue DESC NULLS LAST) = 1
),
held AS (
  SELECT c.magtemplates_id, c.planning_choice, count(*) AS entities, coalesce(any_value(s.initial_data_loaded), '') = 'N' AS first_load
  FROM choices c JOIN templates t ON t.id = c.magtemplates_id JOIN seasons s ON s.id = t.seasons_id
  WHERE s.track_delta = 'Y' AND c.planning_choice <> '' GROUP BY ALL
),
known AS (SELECT DISTINCT magtemplates_id, planning_choice, true AS listed FROM adoptions)
SELECT magtemplates_id, planning_choice, coalesce(entities, 0) AS entities,
  CASE WHEN entities IS NULL THEN 'D' WHEN first_load OR magtemplates_id NOT IN (SELECT magtemplates_id FROM adoptions) THEN 'N'
       WHEN listed IS NULL THEN 'A' END AS state
FROM held FULL JOIN known USING (magtemplates_id, planning_choice)
