-- What entity wide returns, stated in DuckDB SQL over the input tables.
SELECT magtemplates_id, row_id,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 1) AS f1,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 2) AS f2,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 3) AS f3,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 6) AS f6,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 130) AS f130,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 184) AS f184,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 185) AS f185,
  arg_max_null(fieldvalue, (coalesce(epoch_us(modified_date), -9223372036854775807), coalesce(epoch_us(create_date), -9223372036854775807), fieldvalue IS NOT NULL, fieldvalue)) FILTER (WHERE fields_id = 186) AS f186,
  max(modified_date) AS last_modified, count(*) AS cell_count
FROM cells GROUP BY magtemplates_id, row_id
