-- What date shape counts returns, stated in DuckDB SQL over the input tables.
SELECT fields_id,
  CASE WHEN fieldvalue IS NULL OR fieldvalue = '' THEN 'absent'
       WHEN length(fieldvalue) <= 9 AND length(fieldvalue) - length(replace(fieldvalue, '-', '')) = 2 THEN 'dmy'
       WHEN strpos(substr(fieldvalue, 1, 4), '/') > 0 AND length(fieldvalue) <= 10 THEN 'mdy'
       WHEN strpos(substr(fieldvalue, 1, 4), '/') > 0 THEN 'mdy_time'
       ELSE 'other' END AS shape,
  count(*) AS "values", sum(CAST(coalesce(((length(fieldvalue) <= 9 AND length(fieldvalue) - length(replace(fieldvalue, '-', '')) = 2 AND regexp_full_match(fieldvalue, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(regexp_extract(fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) > 0) AND strftime(try_strptime('20' || regexp_extract(fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 3) || '-' || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(regexp_extract(fieldvalue, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(fieldvalue, '^([0-9]{1,2})-', 1), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') IS NOT NULL) OR ((strpos(substr(fieldvalue, 1, 4), '/') > 0 AND regexp_full_match((CASE WHEN length(fieldvalue) <= 10 THEN fieldvalue WHEN strpos(fieldvalue, ',') > 0 THEN split_part(fieldvalue, ',', 1) END), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_extract((CASE WHEN length(fieldvalue) <= 10 THEN fieldvalue WHEN strpos(fieldvalue, ',') > 0 THEN split_part(fieldvalue, ',', 1) END), '([0-9]{4})$', 1) <> '0000') AND strftime(try_strptime(regexp_extract((CASE WHEN length(fieldvalue) <= 10 THEN fieldvalue WHEN strpos(fieldvalue, ',') > 0 THEN split_part(fieldvalue, ',', 1) END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract((CASE WHEN length(fieldvalue) <= 10 THEN fieldvalue WHEN strpos(fieldvalue, ',') > 0 THEN split_part(fieldvalue, ',', 1) END), '^([0-9]{1,2})/', 1), 2, '0') || '-' || lpad(regexp_extract((CASE WHEN length(fieldvalue) <= 10 THEN fieldvalue WHEN strpos(fieldvalue, ',') > 0 THEN split_part(fieldvalue, ',', 1) END), '^([0-9]{1,2})/([0-9]{1,2})/', 2), 2, '0'), '%Y-%m-%d'), '%Y-%m-%d') IS NOT NULL), false) AS BIGINT)) AS readable
FROM cells GROUP BY ALL
