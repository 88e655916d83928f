-- Zip texts as a numeric detour would leave them, per column.
WITH v AS (
  SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END AS raw FROM raw_customers
  UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END AS raw FROM raw_sellers
  UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS raw FROM raw_geolocation
), n AS (SELECT * FROM v WHERE raw IS NOT NULL),
flag AS (SELECT table_name, column_name, bool_and(regexp_matches(raw, '\A[+-]?[0-9]+\z')) AS all_int FROM n GROUP BY ALL),
d AS (SELECT DISTINCT table_name, column_name, raw FROM n)
SELECT d.table_name, d.column_name, d.raw,
  CASE WHEN NOT f.all_int THEN d.raw
       ELSE (CASE WHEN left(d.raw, 1) = '-' AND ltrim(regexp_replace(d.raw, '^[+-]', ''), '0') <> '' THEN '-' ELSE '' END)
            || CASE WHEN ltrim(regexp_replace(d.raw, '^[+-]', ''), '0') = '' THEN '0' ELSE ltrim(regexp_replace(d.raw, '^[+-]', ''), '0') END
  END AS value
FROM d JOIN flag f USING (table_name, column_name)
