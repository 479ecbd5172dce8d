-- What anchor backfill as written returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT t.mag_id, t.mag_name, n.magtemplates_id, t.templates_name AS magtemplates_name,
  n.row_id, t.brand_id, t.brand_name, t.seasons_id, t.season_year, t.season_name, t.season_shortname,
  'Planning_Choice__c' AS sf_fieldname, v.fieldvalue, 137 AS sort_order, n.magtemplates_id AS segment_count,
  d.create_date, d.modified_date, 'N' AS status
FROM nopc n JOIN templates t ON t.id = n.magtemplates_id
JOIN (SELECT DISTINCT magtemplates_id, row_id, fieldvalue FROM cells WHERE fields_id = 3 AND (fieldvalue IS NOT NULL AND fieldvalue <> '')) v
  ON v.magtemplates_id = n.magtemplates_id AND v.row_id = n.row_id
JOIN (SELECT DISTINCT magtemplates_id, row_id, create_date, modified_date FROM delta) d
  ON d.magtemplates_id = n.magtemplates_id AND d.row_id = n.row_id
