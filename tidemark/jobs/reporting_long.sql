-- What reporting long returns, stated in DuckDB SQL over the input tables.
SELECT magtemplates_id, row_id, flex_year, flex_season, 'planning_choice' AS column_name, planning_choice AS value FROM reporting WHERE (planning_choice IS NOT NULL AND planning_choice <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'color_marketing_name' AS column_name, color_marketing_name AS value FROM reporting WHERE (color_marketing_name IS NOT NULL AND color_marketing_name <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'masterstyle_desc' AS column_name, masterstyle_desc AS value FROM reporting WHERE (masterstyle_desc IS NOT NULL AND masterstyle_desc <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'generic_desc' AS column_name, generic_desc AS value FROM reporting WHERE (generic_desc IS NOT NULL AND generic_desc <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'shared_unique' AS column_name, shared_unique AS value FROM reporting WHERE (shared_unique IS NOT NULL AND shared_unique <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'category_desc' AS column_name, category_desc AS value FROM reporting WHERE (category_desc IS NOT NULL AND category_desc <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'store_colorway_size_run' AS column_name, store_colorway_size_run AS value FROM reporting WHERE (store_colorway_size_run IS NOT NULL AND store_colorway_size_run <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'digital_clr_sz_prof_run' AS column_name, digital_clr_sz_prof_run AS value FROM reporting WHERE (digital_clr_sz_prof_run IS NOT NULL AND digital_clr_sz_prof_run <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'sea_size_run' AS column_name, sea_size_run AS value FROM reporting WHERE (sea_size_run IS NOT NULL AND sea_size_run <> '')
UNION ALL
SELECT magtemplates_id, row_id, flex_year, flex_season, 'china_color_size_run' AS column_name, china_color_size_run AS value FROM reporting WHERE (china_color_size_run IS NOT NULL AND china_color_size_run <> '')
