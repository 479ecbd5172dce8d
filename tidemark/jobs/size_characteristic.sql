-- Size codes of class 026 by trimmed object; articles without one have a null.
WITH chosen AS (
  SELECT matnr FROM (
    SELECT matnr, 'article' AS origin, last_update_ts AS changed FROM articles
    UNION ALL
    SELECT objek, 'flag', last_update_ts FROM article_chars WHERE atinn = 'MARKETPLACE' AND atwrt = '0001'
  )
  GROUP BY matnr
  HAVING count(DISTINCT origin) = 2
    AND bool_or(changed > TIMESTAMP '2026-12-01' AND changed <= TIMESTAMP '2027-01-01')
)
SELECT matnr, unnest(coalesce(codes, [NULL])) AS size_code
FROM chosen LEFT JOIN (
  SELECT objek_trim AS matnr, list(atwrt) AS codes FROM article_chars WHERE atinn = 'SIZE' AND klart = '026' GROUP BY ALL
) USING (matnr)
