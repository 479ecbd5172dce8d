-- What delta extract as written returns, stated in DuckDB SQL over the steps in run_steps.sql.
-- A cell is repeated for each generic number of its entity and each matching master row.
WITH generics AS (SELECT magtemplates_id, row_id, count(*) AS m FROM cells WHERE fields_id = 6 AND fieldvalue <> '' GROUP BY ALL),
matches AS (
  SELECT e.magtemplates_id, e.row_id, sum(len(list_filter(e.colours, lambda c: c = s.zz_choiceid))) AS n
  FROM styles e JOIN style_colours s ON s.zz_plmid = e.style AND s.flex_year = e.season_year AND s.flex_season = e.season_name
  GROUP BY ALL)
SELECT r.* EXCLUDE (style_level)
FROM records r JOIN generics USING (magtemplates_id, row_id) JOIN matches USING (magtemplates_id, row_id), range(CAST(m * n AS BIGINT))
WHERE (r.magtemplates_id, r.row_id) IN (SELECT * FROM elig) AND r.modified_date IS NOT NULL
  AND ((SELECT since FROM wm) IS NULL OR r.modified_date > (SELECT since FROM wm))
