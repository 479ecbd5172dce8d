-- What article change stream returns, stated in DuckDB SQL over the input tables.
SELECT DISTINCT a.matnr FROM articles a JOIN article_chars c ON c.objek = a.matnr
WHERE c.atinn = 'MARKETPLACE' AND c.atwrt = '0001' AND c.last_update_ts > TIMESTAMP '2026-12-01 00:00:00'
