WITH live AS (
  SELECT DISTINCT c.fieldvalue AS planning_choice
  FROM cells c
  WHERE c.fields_id = 3 AND c.fieldvalue <> '' AND c.magtemplates_id IN (
    SELECT id FROM templates WHERE seasons_id IN (
      SELECT id FROM seasons WHERE track_delta = 'Y' AND initial_data_loaded IN ('Y', 'N')))
), facts AS (
  SELECT trim(zz_choiceid, ' ') AS planning_choice, matnr,
    matnr IN (SELECT objek FROM article_chars WHERE atinn = 'MARKETPLACE' AND atwrt = '0001') AS flagged,
    attyp NOT IN ('', '01')
      AND zz_style IN (SELECT matnr FROM style_texts WHERE spras = 'E' AND kind = 'maktm')
      AND zz_style IN (SELECT matnr FROM style_texts WHERE spras = 'E' AND kind = 'maktx') AS described,
    matnr IN (
      SELECT matnr FROM (SELECT matnr, unnest(prices) AS p FROM article_details)
      WHERE p.vkorg = '1108' AND p.status = 'A' AND p.kbetr IS NOT NULL) AS has_price
  FROM articles
)
SELECT planning_choice,
  count(DISTINCT matnr) AS articles,
  count(DISTINCT matnr) FILTER (flagged) AS marketplace,
  count(DISTINCT matnr) FILTER (flagged AND described) AS exportable,
  count(DISTINCT matnr) FILTER (flagged AND described AND has_price) AS priced
FROM live LEFT JOIN facts USING (planning_choice)
GROUP BY planning_choice
