-- State codes that are not two capital ASCII letters.
SELECT DISTINCT 'customers' AS table_name, src_file, src_row, 'customer_state_format' AS rule, value
  FROM (SELECT src_file, src_row, CASE WHEN length(x) <= 2 THEN x WHEN regexp_matches(substr(x, 3), '\A +\z') THEN substr(x, 1, 2) END AS value FROM (SELECT src_file, src_row, CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END AS x FROM raw_customers))
  WHERE value IS NOT NULL AND NOT regexp_matches(value, '\A[A-Z]{2}\z')
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, src_file, src_row, 'seller_state_format' AS rule, value
  FROM (SELECT src_file, src_row, CASE WHEN length(x) <= 2 THEN x WHEN regexp_matches(substr(x, 3), '\A +\z') THEN substr(x, 1, 2) END AS value FROM (SELECT src_file, src_row, CASE WHEN seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_state END AS x FROM raw_sellers))
  WHERE value IS NOT NULL AND NOT regexp_matches(value, '\A[A-Z]{2}\z')
UNION ALL
SELECT DISTINCT 'geolocation' AS table_name, src_file, src_row, 'geolocation_state_format' AS rule, value
  FROM (SELECT src_file, src_row, CASE WHEN length(x) <= 2 THEN x WHEN regexp_matches(substr(x, 3), '\A +\z') THEN substr(x, 1, 2) END AS value FROM (SELECT src_file, src_row, CASE WHEN geolocation_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_state END AS x FROM raw_geolocation))
  WHERE value IS NOT NULL AND NOT regexp_matches(value, '\A[A-Z]{2}\z')
