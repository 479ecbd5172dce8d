-- What cell change stream returns, stated in DuckDB SQL over the steps in run_steps.sql.
SELECT t.mag_id, t.mag_name, c.magtemplates_id, t.templates_name AS magtemplates_name, c.row_id, t.brand_id, t.brand_name, t.seasons_id, t.season_year, t.season_name, t.season_shortname, f.salesforce_name AS sf_fieldname, c.fieldvalue, f.sort_order, c.magtemplates_id AS segment_count, c.create_date, c.modified_date, 'N' AS status
FROM sc c JOIN templates t ON t.id = c.magtemplates_id JOIN field_map f ON f.fields_id = c.fields_id
WHERE c.modified_date > (SELECT since FROM wm)
