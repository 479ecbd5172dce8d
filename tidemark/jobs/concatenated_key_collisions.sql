-- What concatenated key collisions returns, stated in DuckDB SQL over the input tables.
WITH e AS (SELECT DISTINCT magtemplates_id, row_id, CAST(magtemplates_id AS VARCHAR) || CAST(row_id AS VARCHAR) AS k FROM cells)
SELECT a.k AS key_text, a.magtemplates_id AS magtemplates_id_a, a.row_id AS row_id_a,
       b.magtemplates_id AS magtemplates_id_b, b.row_id AS row_id_b
FROM e a JOIN e b ON a.k = b.k AND (a.magtemplates_id, a.row_id) < (b.magtemplates_id, b.row_id)
