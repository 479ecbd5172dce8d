-- Articles flagged for the marketplace that have a change in the window on either side.
SELECT matnr FROM (
  SELECT matnr, 'article' AS origin, last_update_ts AS changed FROM articles
  UNION ALL
  SELECT objek, 'flag', last_update_ts FROM article_chars WHERE atinn = 'MARKETPLACE' AND atwrt = '0001'
)
GROUP BY matnr
HAVING count(DISTINCT origin) = 2
  AND bool_or(changed > TIMESTAMP '2026-12-01' AND changed <= TIMESTAMP '2027-01-01')
