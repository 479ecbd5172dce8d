-- What ledger coverage returns, stated in DuckDB SQL over the input tables.
WITH live AS (
  SELECT DISTINCT c.magtemplates_id, c.fieldvalue AS planning_choice FROM cells c
  JOIN templates t ON t.id = c.magtemplates_id JOIN seasons s ON s.id = t.seasons_id
  WHERE c.fields_id = 3 AND s.track_delta = 'Y' AND c.fieldvalue IS NOT NULL AND c.fieldvalue <> ''
),
led AS (SELECT DISTINCT magtemplates_id, planning_choice FROM adoptions),
pairs AS (
  SELECT coalesce(l.magtemplates_id, v.magtemplates_id) AS magtemplates_id,
         l.magtemplates_id IS NOT NULL AS l, v.magtemplates_id IS NOT NULL AS c
  FROM led l FULL OUTER JOIN live v
    ON l.magtemplates_id = v.magtemplates_id AND l.planning_choice = v.planning_choice
)
SELECT magtemplates_id,
       CAST(sum(CASE WHEN l THEN 1 ELSE 0 END) AS BIGINT) AS ledger_pairs,
       CAST(sum(CASE WHEN l AND c THEN 1 ELSE 0 END) AS BIGINT) AS live_pairs,
       CAST(sum(CASE WHEN l AND NOT c THEN 1 ELSE 0 END) AS BIGINT) AS gone_pairs,
       CAST(sum(CASE WHEN c AND NOT l THEN 1 ELSE 0 END) AS BIGINT) AS unregistered_choices
FROM pairs GROUP BY magtemplates_id
