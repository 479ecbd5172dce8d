-- What date normalise returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT t.mag_id, t.mag_name, c.magtemplates_id, t.templates_name AS magtemplates_name, c.row_id,
  t.brand_id, t.brand_name, t.seasons_id, t.season_year, t.season_name, t.season_shortname,
  f.salesforce_name AS sf_fieldname, coalesce(CASE WHEN (length(c.fieldvalue) <= 9 AND length(c.fieldvalue) - length(replace(c.fieldvalue, '-', '')) = 2 AND regexp_full_match(c.fieldvalue, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(regexp_extract(c.fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) > 0) THEN strftime(try_strptime('20' || regexp_extract(c.fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 3) || '-' || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(regexp_extract(c.fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(c.fieldvalue, '^([0-9]{1,2})-', 1), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') END, CASE WHEN f.text_date = 'Y' AND (strpos(substr(c.fieldvalue, 1, 4), '/') > 0 AND regexp_full_match((CASE WHEN length(c.fieldvalue) <= 10 THEN c.fieldvalue WHEN strpos(c.fieldvalue, ',') > 0 THEN split_part(c.fieldvalue, ',', 1) END), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_extract((CASE WHEN length(c.fieldvalue) <= 10 THEN c.fieldvalue WHEN strpos(c.fieldvalue, ',') > 0 THEN split_part(c.fieldvalue, ',', 1) END), '([0-9]{4})$', 1) <> '0000') THEN strftime(try_strptime(regexp_extract((CASE WHEN length(c.fieldvalue) <= 10 THEN c.fieldvalue WHEN strpos(c.fieldvalue, ',') > 0 THEN split_part(c.fieldvalue, ',', 1) END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract((CASE WHEN length(c.fieldvalue) <= 10 THEN c.fieldvalue WHEN strpos(c.fieldvalue, ',') > 0 THEN split_part(c.fieldvalue, ',', 1) END), '^([0-9]{1,2})/', 1), 2, '0') || '-' || lpad(regexp_extract((CASE WHEN length(c.fieldvalue) <= 10 THEN c.fieldvalue WHEN strpos(c.fieldvalue, ',') > 0 THEN split_part(c.fieldvalue, ',', 1) END), '^([0-9]{1,2})/([0-9]{1,2})/', 2), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') END, c.fieldvalue) AS fieldvalue, f.sort_order, c.magtemplates_id AS segment_count,
  c.create_date, c.modified_date, 'N' AS status
FROM sc c JOIN templates t ON t.id = c.magtemplates_id JOIN field_map f ON f.fields_id = c.fields_id
