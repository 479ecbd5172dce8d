-- Every combination of an article's marketplace flags and style lifecycles.
WITH chosen AS (
  SELECT matnr FROM (
    SELECT matnr, 'article' AS origin, last_update_ts AS changed FROM articles
    UNION ALL
    SELECT objek, 'flag', last_update_ts FROM article_chars WHERE atinn = 'MARKETPLACE' AND atwrt = '0001'
  )
  GROUP BY matnr
  HAVING count(DISTINCT origin) = 2
    AND bool_or(changed > TIMESTAMP '2026-12-01' AND changed <= TIMESTAMP '2027-01-01')
), held AS (
  SELECT objek AS matnr,
    list(if(atwrt IS NOT DISTINCT FROM '0001', 'YES', 'NO')) FILTER (atinn = 'MARKETPLACE') AS flags,
    list(atwrt) FILTER (atinn = 'STYLE_LIFECYCLE') AS cycles
  FROM article_chars GROUP BY ALL
), flagged AS (
  SELECT matnr, unnest(flags) AS market_place, cycles FROM held SEMI JOIN chosen USING (matnr)
)
SELECT matnr, market_place, unnest(coalesce(cycles, [NULL])) AS style_lifecycle FROM flagged
