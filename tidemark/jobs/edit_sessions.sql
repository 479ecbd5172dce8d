-- What the stream of edit sessions ends with, stated in DuckDB SQL over the input tables.
WITH edits AS (
  SELECT *, modified_date - lag(modified_date) OVER (PARTITION BY magtemplates_id ORDER BY modified_date) > INTERVAL 30 MINUTE AS later
  FROM cells WHERE modified_date IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (later) OVER (PARTITION BY magtemplates_id ORDER BY modified_date) AS nth FROM edits)
SELECT magtemplates_id, min(modified_date) AS session_start, max(modified_date) AS session_end, count(*) AS edits, count(DISTINCT row_id) AS entities
FROM numbered GROUP BY magtemplates_id, nth
