-- Review scores outside one to five after integer conversion.
WITH r AS (SELECT DISTINCT src_file, src_row, CASE WHEN review_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_score END AS raw FROM raw_order_reviews),
x AS (SELECT src_file, src_row, CASE WHEN regexp_matches(raw, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(raw) AS DECIMAL(38,0)) END AS d FROM r),
v AS (SELECT src_file, src_row, CAST(CASE WHEN d BETWEEN -2147483648 AND 2147483647 THEN d END AS INTEGER) AS value FROM x)
SELECT 'order_reviews' AS table_name, src_file, src_row, 'review_score' AS rule, value
FROM v WHERE value IS NOT NULL AND (value < 1 OR value > 5)
