-- Zip prefixes that are not four or five ASCII digits.
SELECT DISTINCT 'customers' AS table_name, src_file, src_row, 'customer_zip_code_prefix_valid' AS rule, value
  FROM (SELECT src_file, src_row, CASE WHEN length(x) <= 5 THEN x WHEN regexp_matches(substr(x, 6), '\A +\z') THEN substr(x, 1, 5) END AS value FROM (SELECT src_file, src_row, CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END AS x FROM raw_customers))
  WHERE value IS NOT NULL AND NOT regexp_matches(value, '\A[0-9]{4,5}\z')
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, src_file, src_row, 'seller_zip_code_prefix_valid' AS rule, value
  FROM (SELECT src_file, src_row, CASE WHEN length(x) <= 5 THEN x WHEN regexp_matches(substr(x, 6), '\A +\z') THEN substr(x, 1, 5) END AS value FROM (SELECT src_file, src_row, CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END AS x FROM raw_sellers))
  WHERE value IS NOT NULL AND NOT regexp_matches(value, '\A[0-9]{4,5}\z')
UNION ALL
SELECT DISTINCT 'geolocation' AS table_name, src_file, src_row, 'geolocation_zip_code_prefix_valid' AS rule, value
  FROM (SELECT src_file, src_row, CASE WHEN length(x) <= 5 THEN x WHEN regexp_matches(substr(x, 6), '\A +\z') THEN substr(x, 1, 5) END AS value FROM (SELECT src_file, src_row, CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS x FROM raw_geolocation))
  WHERE value IS NOT NULL AND NOT regexp_matches(value, '\A[0-9]{4,5}\z')
