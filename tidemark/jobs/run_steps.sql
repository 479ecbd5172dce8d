-- Steps of a change-feed run that the statements beside this file build on, in DuckDB SQL over the input tables.
sm AS (
  SELECT id, year, name, shortname,
         CASE WHEN track_delta = 'Y' AND initial_data_loaded = 'Y' THEN 'delta'
              WHEN track_delta = 'Y' AND initial_data_loaded = 'N' THEN 'initial'
              ELSE 'untracked' END AS mode
  FROM seasons
),
tt AS (SELECT t.*, sm.mode FROM templates t JOIN sm ON sm.id = t.seasons_id WHERE sm.mode IN ('delta', 'initial')),
sc AS (SELECT c.*, tt.mode, tt.season_year, tt.season_name FROM cells c JOIN tt ON tt.id = c.magtemplates_id),
wm AS (SELECT max(runtime) AS since FROM run_log WHERE id = (SELECT max(id) FROM run_log)),
-- Entities with a generic number and an adoption date.
required AS (
  SELECT magtemplates_id, row_id, mode FROM sc WHERE fieldvalue <> '' GROUP BY ALL
  HAVING bool_or(fields_id = 6) AND bool_or(fields_id IN (184, 185, 186))
),
-- Each entity's style numbers, one a row, with all its colour codes.
styles AS (
  SELECT magtemplates_id, row_id, mode, season_year, season_name,
    unnest(list(fieldvalue) FILTER (fields_id = 1)) AS style, list(fieldvalue) FILTER (fields_id = 2) AS colours
  FROM sc WHERE fields_id IN (1, 2) AND fieldvalue <> '' GROUP BY magtemplates_id, row_id, mode, season_year, season_name
),
-- Entities with one of the style and colour pairs that the master lists for their season.
matched AS (
  SELECT DISTINCT e.magtemplates_id, e.row_id, e.mode FROM styles e
  SEMI JOIN style_colours m ON m.zz_plmid = e.style AND m.flex_year = e.season_year AND m.flex_season = e.season_name
    AND list_contains(e.colours, m.zz_choiceid)
),
req_delta AS (SELECT magtemplates_id, row_id FROM required WHERE mode = 'delta'),
match_delta AS (SELECT magtemplates_id, row_id FROM matched WHERE mode = 'delta'),
req_initial AS (SELECT magtemplates_id, row_id FROM required WHERE mode = 'initial'),
match_initial AS (SELECT magtemplates_id, row_id FROM matched WHERE mode = 'initial'),
elig AS (SELECT * FROM req_delta INTERSECT SELECT * FROM match_delta),
-- Every mapped cell as a staged record.
records AS (
  SELECT t.mag_id, t.mag_name, c.magtemplates_id, t.templates_name AS magtemplates_name, c.row_id, t.brand_id, t.brand_name,
    t.seasons_id, t.season_year, t.season_name, t.season_shortname, f.salesforce_name AS sf_fieldname, c.fieldvalue, f.sort_order,
    c.magtemplates_id AS segment_count, c.create_date, c.modified_date, 'N' AS status, f.style_level
  FROM cells c JOIN templates t ON t.id = c.magtemplates_id JOIN field_map f ON f.fields_id = c.fields_id
),
delta AS (
  SELECT * EXCLUDE (style_level) FROM records
  WHERE (magtemplates_id, row_id) IN (SELECT * FROM elig) AND modified_date <= TIMESTAMP '2027-01-01 00:00:00'
    AND ((SELECT since FROM wm) IS NULL OR modified_date > (SELECT since FROM wm))
),
snapc AS (
  SELECT DISTINCT magtemplates_id, row_id FROM reporting
  WHERE color_marketing_name <> '' AND season_shortname IN (SELECT shortname FROM sm WHERE mode = 'initial')
),
init AS (
  SELECT * EXCLUDE (style_level) FROM records
  WHERE (magtemplates_id, row_id) IN (SELECT * FROM req_initial INTERSECT SELECT * FROM snapc)
),
gen_i AS (SELECT DISTINCT magtemplates_id, row_id FROM sc WHERE mode = 'initial' AND fields_id = 6 AND fieldvalue <> ''),
style AS (
  SELECT * EXCLUDE (style_level) FROM records
  WHERE style_level = 'Y' AND (magtemplates_id, row_id) IN (SELECT * FROM gen_i EXCEPT SELECT * FROM match_initial)
),
nopc AS (
  SELECT DISTINCT magtemplates_id, row_id FROM delta
  EXCEPT SELECT magtemplates_id, row_id FROM delta WHERE sf_fieldname = 'Planning_Choice__c' AND fieldvalue <> ''
),
f3 AS (
  SELECT magtemplates_id, row_id, fieldvalue FROM (
    SELECT c.magtemplates_id, c.row_id, c.fieldvalue,
           row_number() OVER (PARTITION BY c.magtemplates_id, c.row_id
                              ORDER BY c.modified_date DESC NULLS LAST, c.fieldvalue DESC) AS rn
    FROM cells c JOIN nopc n ON n.magtemplates_id = c.magtemplates_id AND n.row_id = c.row_id
    WHERE c.fields_id = 3 AND c.fieldvalue <> '') WHERE rn = 1
),
bd AS (
  SELECT magtemplates_id, row_id, create_date, modified_date FROM (
    SELECT d.magtemplates_id, d.row_id, d.create_date, d.modified_date,
           row_number() OVER (PARTITION BY d.magtemplates_id, d.row_id
                              ORDER BY d.modified_date DESC NULLS LAST, d.create_date DESC NULLS LAST) AS rn
    FROM delta d JOIN nopc n ON n.magtemplates_id = d.magtemplates_id AND n.row_id = d.row_id) WHERE rn = 1
),
backfill AS (
  SELECT t.mag_id, t.mag_name, f3.magtemplates_id, t.templates_name AS magtemplates_name, f3.row_id, t.brand_id,
         t.brand_name, t.seasons_id, t.season_year, t.season_name, t.season_shortname,
         'Planning_Choice__c' AS sf_fieldname, f3.fieldvalue, 137 AS sort_order, f3.magtemplates_id AS segment_count,
         bd.create_date, bd.modified_date, 'N' AS status
  FROM f3 JOIN bd ON bd.magtemplates_id = f3.magtemplates_id AND bd.row_id = f3.row_id
  JOIN templates t ON t.id = f3.magtemplates_id
),
anchors AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM delta UNION ALL SELECT * FROM backfill UNION ALL SELECT * FROM init UNION ALL SELECT * FROM style)
  WHERE sf_fieldname = 'Planning_Choice__c'
),
af AS (
  SELECT DISTINCT a.magtemplates_id, a.row_id, a.fieldvalue AS planning_choice,
    CASE WHEN EXISTS (SELECT 1 FROM seasons s WHERE s.track_delta = 'Y' AND s.initial_data_loaded = 'N'
                      AND s.year = a.season_year AND s.name = a.season_name) THEN 'N'
         WHEN NOT EXISTS (SELECT 1 FROM adoptions l WHERE l.magtemplates_id = a.magtemplates_id) THEN 'N'
         WHEN NOT EXISTS (SELECT 1 FROM adoptions l WHERE l.magtemplates_id = a.magtemplates_id
                          AND l.planning_choice = a.fieldvalue AND a.fieldvalue <> '') THEN 'A'
    END AS new_add_delete
  FROM anchors a
),
aent AS (SELECT DISTINCT magtemplates_id, row_id FROM af WHERE new_add_delete = 'A' AND planning_choice <> ''),
refresh AS (
  SELECT * EXCLUDE (style_level) FROM records
  WHERE fieldvalue <> '' AND sf_fieldname <> 'Planning_Choice__c' AND (magtemplates_id, row_id) IN (SELECT * FROM aent)
),
keyless AS (
  SELECT magtemplates_id, row_id FROM (SELECT magtemplates_id, row_id FROM delta UNION SELECT magtemplates_id, row_id FROM init
                                       UNION SELECT magtemplates_id, row_id FROM style)
  EXCEPT
  SELECT magtemplates_id, row_id FROM (SELECT * FROM delta UNION ALL SELECT * FROM backfill UNION ALL SELECT * FROM init
                                       UNION ALL SELECT * FROM style) WHERE sf_fieldname = 'Planning_Choice__c'
),
bkd AS (
  SELECT a.* REPLACE (r.name AS sf_fieldname, r.value AS fieldvalue, r.sort AS sort_order) FROM anchors a JOIN (
    SELECT DISTINCT trim(v.planning_choice, ' ') AS choice, v.flex_year, v.flex_season, r.name, r.sort, r.value FROM reporting v, unnest([
      {'name': 'Master_Style_Desc__c', 'sort': 118, 'value': v.masterstyle_desc},
      {'name': 'Generic_Description__c', 'sort': 264, 'value': v.generic_desc}]) AS t(r) WHERE r.value <> ''
  ) r ON r.choice = a.fieldvalue AND r.flex_year = a.season_year AND r.flex_season = a.season_name
  WHERE a.fieldvalue <> ''
),
nm AS (
  SELECT * REPLACE ('Name' AS sf_fieldname, magtemplates_id || coalesce(fieldvalue, '') AS fieldvalue, 999 AS sort_order) FROM anchors
),
ctx AS (
  SELECT a.* REPLACE (r.name AS sf_fieldname, r.value AS fieldvalue, r.sort AS sort_order)
  FROM anchors a LEFT JOIN af ON af.magtemplates_id = a.magtemplates_id AND af.row_id = a.row_id
    AND af.planning_choice IS NOT DISTINCT FROM a.fieldvalue,
    unnest([
      {'name': 'MAG_Name__c', 'sort': 998, 'value': a.mag_name},
      {'name': 'SEASON_SHORTNAME__c', 'sort': 997, 'value': a.season_shortname},
      {'name': 'Season_Year__c', 'sort': 996, 'value': a.season_year},
      {'name': 'Season_Name__c', 'sort': 995, 'value': a.season_name},
      {'name': 'Magtemplates_Id__c', 'sort': 990, 'value': CAST(a.magtemplates_id AS VARCHAR)},
      {'name': 'Row_Id__c', 'sort': 989, 'value': CAST(a.row_id + 1 AS VARCHAR)},
      {'name': 'NEW_ADD_DELETE__c', 'sort': 988, 'value': af.new_add_delete}]) AS t(r)
),
br AS (
  SELECT a.* REPLACE ('Brand__c' AS sf_fieldname, b.name AS fieldvalue, 991 AS sort_order) FROM anchors a JOIN brands b ON b.id = a.brand_id
),
trig AS (
  SELECT a.* REPLACE (r.name AS sf_fieldname, r.value AS fieldvalue, r.sort AS sort_order) FROM anchors a JOIN (
    SELECT DISTINCT v.magtemplates_id, v.row_id, r.name, r.sort, r.value FROM reporting v, unnest([
      {'name': 'Shared_Unique__c', 'sort': 994, 'value': v.shared_unique},
      {'name': 'SAP_Category_Desc__c', 'sort': 993, 'value': v.category_desc},
      {'name': 'Flex_Color_Marketing_Name__c', 'sort': 992, 'value': v.color_marketing_name}]) AS t(r) WHERE r.value <> ''
  ) r ON r.magtemplates_id = a.magtemplates_id AND r.row_id = a.row_id
),
szr AS (
  SELECT a.* REPLACE (r.name AS sf_fieldname, r.value AS fieldvalue, r.sort AS sort_order, m.modified_date AS modified_date) FROM anchors a JOIN (
    SELECT DISTINCT v.magtemplates_id, v.row_id, r.name, r.sort, r.value FROM reporting v, unnest([
      {'name': 'Stores_Color_Size_Run__c', 'sort': 194, 'value': v.store_colorway_size_run},
      {'name': 'Digital_Color_Size_Run__c', 'sort': 51, 'value': v.digital_clr_sz_prof_run},
      {'name': 'SEA_Size_Run__c', 'sort': 151, 'value': v.sea_size_run},
      {'name': 'China_Color_Size_Run__c', 'sort': 18, 'value': v.china_color_size_run}]) AS t(r) WHERE r.value <> ''
  ) r ON r.magtemplates_id = a.magtemplates_id AND r.row_id = a.row_id
  JOIN cells m ON m.magtemplates_id = a.magtemplates_id AND m.row_id = a.row_id AND m.fields_id = 130
),
derived AS (SELECT * FROM bkd UNION ALL SELECT * FROM nm UNION ALL SELECT * FROM ctx UNION ALL SELECT * FROM br
            UNION ALL SELECT * FROM trig UNION ALL SELECT * FROM szr),
live AS (
  SELECT c.magtemplates_id, c.fieldvalue AS planning_choice FROM cells c
  JOIN templates t ON t.id = c.magtemplates_id JOIN seasons s ON s.id = t.seasons_id
  WHERE c.fields_id = 3 AND s.track_delta = 'Y'
),
gone AS (
  SELECT DISTINCT l.magtemplates_id, l.planning_choice FROM adoptions l
  WHERE NOT EXISTS (SELECT 1 FROM live v WHERE v.magtemplates_id = l.magtemplates_id AND v.planning_choice = l.planning_choice)
),
tomb AS (
  SELECT 999999 AS mag_id, 'MAG_DELETE' AS mag_name, g.magtemplates_id, 'MAGTEMPLATES_DELETE' AS magtemplates_name, 999999 AS row_id,
    999999 AS brand_id, 'BRAND_DELETE' AS brand_name, 999999 AS seasons_id, '9999' AS season_year, 'SEASON_DELETE' AS season_name,
    '9999' AS season_shortname, r.name AS sf_fieldname, r.value AS fieldvalue, r.sort AS sort_order, g.magtemplates_id AS segment_count,
    TIMESTAMP '2027-01-01 00:00:00' AS create_date, TIMESTAMP '2027-01-01 00:00:00' AS modified_date,
    CASE WHEN r.sort <> 137 THEN 'N' END AS status, CASE WHEN r.sort = 137 THEN 'D' END AS new_add_delete
  FROM gone g, unnest([
      {'name': 'Planning_Choice__c', 'sort': 137, 'value': g.planning_choice},
      {'name': 'Name', 'sort': 999, 'value': g.magtemplates_id || coalesce(g.planning_choice, '')},
      {'name': 'MAG_Name__c', 'sort': 998, 'value': 'MAG_DELETE'},
      {'name': 'SEASON_SHORTNAME__c', 'sort': 997, 'value': '9999'},
      {'name': 'Season_Year__c', 'sort': 996, 'value': '9999'},
      {'name': 'Season_Name__c', 'sort': 995, 'value': 'SEASON_DELETE'},
      {'name': 'Magtemplates_Id__c', 'sort': 990, 'value': CAST(g.magtemplates_id AS VARCHAR)},
      {'name': 'Row_Id__c', 'sort': 989, 'value': '1000000'},
      {'name': 'NEW_ADD_DELETE__c', 'sort': 988, 'value': 'D'}]) AS t(r)
),
cam AS (SELECT trim(zz_choiceid) AS choice, max(matnr) AS article FROM articles
  WHERE trim(zz_choiceid) <> '' GROUP BY 1),
base AS (
  SELECT * FROM (
    SELECT * FROM (SELECT * FROM delta UNION ALL SELECT * FROM backfill UNION ALL SELECT * FROM init UNION ALL SELECT * FROM style) x
    WHERE x.sf_fieldname = 'Planning_Choice__c' OR (x.magtemplates_id, x.row_id) NOT IN (SELECT * FROM aent)
    UNION ALL SELECT * FROM refresh) y
  WHERE (y.magtemplates_id, y.row_id) NOT IN (SELECT * FROM keyless)
),
flagged AS (
  SELECT b.*, CASE WHEN b.sf_fieldname = 'Planning_Choice__c' THEN af.new_add_delete END AS new_add_delete
  FROM base b LEFT JOIN af ON b.sf_fieldname = 'Planning_Choice__c' AND af.magtemplates_id = b.magtemplates_id
   AND af.row_id = b.row_id AND af.planning_choice IS NOT DISTINCT FROM b.fieldvalue
  UNION ALL SELECT *, NULL FROM derived
  WHERE sf_fieldname NOT IN ('Master_Style_Desc__c', 'Generic_Description__c') OR (magtemplates_id, row_id) NOT IN (SELECT * FROM aent)
  UNION ALL SELECT * FROM tomb
),
feed AS (
  SELECT r.mag_id, r.mag_name, r.magtemplates_id, r.magtemplates_name, r.row_id, r.brand_id, r.brand_name,
    r.seasons_id, r.season_year, r.season_name, r.season_shortname, r.sf_fieldname, coalesce(CASE WHEN (length(r.fieldvalue) <= 9 AND length(r.fieldvalue) - length(replace(r.fieldvalue, '-', '')) = 2 AND regexp_full_match(r.fieldvalue, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(regexp_extract(r.fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) > 0) THEN strftime(try_strptime('20' || regexp_extract(r.fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 3) || '-' || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(regexp_extract(r.fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(r.fieldvalue, '^([0-9]{1,2})-', 1), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') END, CASE WHEN f.text_date = 'Y' AND (strpos(substr(r.fieldvalue, 1, 4), '/') > 0 AND regexp_full_match((CASE WHEN length(r.fieldvalue) <= 10 THEN r.fieldvalue WHEN strpos(r.fieldvalue, ',') > 0 THEN split_part(r.fieldvalue, ',', 1) END), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_extract((CASE WHEN length(r.fieldvalue) <= 10 THEN r.fieldvalue WHEN strpos(r.fieldvalue, ',') > 0 THEN split_part(r.fieldvalue, ',', 1) END), '([0-9]{4})$', 1) <> '0000') THEN strftime(try_strptime(regexp_extract((CASE WHEN length(r.fieldvalue) <= 10 THEN r.fieldvalue WHEN strpos(r.fieldvalue, ',') > 0 THEN split_part(r.fieldvalue, ',', 1) END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract((CASE WHEN length(r.fieldvalue) <= 10 THEN r.fieldvalue WHEN strpos(r.fieldvalue, ',') > 0 THEN split_part(r.fieldvalue, ',', 1) END), '^([0-9]{1,2})/', 1), 2, '0') || '-' || lpad(regexp_extract((CASE WHEN length(r.fieldvalue) <= 10 THEN r.fieldvalue WHEN strpos(r.fieldvalue, ',') > 0 THEN split_part(r.fieldvalue, ',', 1) END), '^([0-9]{1,2})/([0-9]{1,2})/', 2), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') END, r.fieldvalue) AS fieldvalue,
    r.sort_order, r.segment_count, r.create_date, r.modified_date, r.status, r.new_add_delete
  FROM flagged r LEFT JOIN field_map f ON f.salesforce_name = r.sf_fieldname
)
