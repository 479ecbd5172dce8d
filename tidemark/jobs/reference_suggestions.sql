-- What reference suggestions returns, stated in DuckDB SQL over the steps in run_steps.sql: every
-- entity is compared with all master entries of its season.
WITH master AS (
  SELECT DISTINCT * FROM style_colours WHERE zz_plmid IS NOT NULL AND zz_choiceid IS NOT NULL AND flex_year IS NOT NULL AND flex_season IS NOT NULL
),
near AS (
  SELECT e.magtemplates_id, e.row_id, m.*,
    min(levenshtein(e.style, m.zz_plmid) + list_min(list_transform(e.colours, lambda c: levenshtein(c, m.zz_choiceid)))) AS distance
  FROM styles e JOIN master m ON m.flex_year = e.season_year AND lower(trim(m.flex_season, ' ')) = lower(trim(e.season_name, ' '))
  WHERE e.colours IS NOT NULL AND (e.magtemplates_id, e.row_id) IN (SELECT * FROM req_delta EXCEPT SELECT * FROM match_delta)
  GROUP BY ALL
)
SELECT * FROM near WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY magtemplates_id, row_id)
