-- Declared character limits applied to every distinct normalized varchar text.
SELECT DISTINCT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, raw,
    CASE WHEN length(raw) <= 5 THEN raw
         WHEN regexp_matches(substr(raw, 6), '\A +\z') THEN substr(raw, 1, 5) END AS value
  FROM (SELECT CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END AS raw FROM raw_customers) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'customer_city' AS column_name, raw,
    CASE WHEN length(raw) <= 32 THEN raw
         WHEN regexp_matches(substr(raw, 33), '\A +\z') THEN substr(raw, 1, 32) END AS value
  FROM (SELECT CASE WHEN customer_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_city END AS raw FROM raw_customers) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'customer_state' AS column_name, raw,
    CASE WHEN length(raw) <= 2 THEN raw
         WHEN regexp_matches(substr(raw, 3), '\A +\z') THEN substr(raw, 1, 2) END AS value
  FROM (SELECT CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END AS raw FROM raw_customers) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, raw,
    CASE WHEN length(raw) <= 5 THEN raw
         WHEN regexp_matches(substr(raw, 6), '\A +\z') THEN substr(raw, 1, 5) END AS value
  FROM (SELECT CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS raw FROM raw_geolocation) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'geolocation' AS table_name, 'geolocation_city' AS column_name, raw,
    CASE WHEN length(raw) <= 38 THEN raw
         WHEN regexp_matches(substr(raw, 39), '\A +\z') THEN substr(raw, 1, 38) END AS value
  FROM (SELECT CASE WHEN geolocation_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_city END AS raw FROM raw_geolocation) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'geolocation' AS table_name, 'geolocation_state' AS column_name, raw,
    CASE WHEN length(raw) <= 2 THEN raw
         WHEN regexp_matches(substr(raw, 3), '\A +\z') THEN substr(raw, 1, 2) END AS value
  FROM (SELECT CASE WHEN geolocation_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_state END AS raw FROM raw_geolocation) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'order_payments' AS table_name, 'payment_type' AS column_name, raw,
    CASE WHEN length(raw) <= 11 THEN raw
         WHEN regexp_matches(substr(raw, 12), '\A +\z') THEN substr(raw, 1, 11) END AS value
  FROM (SELECT CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END AS raw FROM raw_order_payments) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, raw,
    CASE WHEN length(raw) <= 50 THEN raw
         WHEN regexp_matches(substr(raw, 51), '\A +\z') THEN substr(raw, 1, 50) END AS value
  FROM (SELECT CASE WHEN review_comment_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_title END AS raw FROM raw_order_reviews) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, raw,
    CASE WHEN length(raw) <= 255 THEN raw
         WHEN regexp_matches(substr(raw, 256), '\A +\z') THEN substr(raw, 1, 255) END AS value
  FROM (SELECT CASE WHEN review_comment_message IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_message END AS raw FROM raw_order_reviews) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'orders' AS table_name, 'order_status' AS column_name, raw,
    CASE WHEN length(raw) <= 11 THEN raw
         WHEN regexp_matches(substr(raw, 12), '\A +\z') THEN substr(raw, 1, 11) END AS value
  FROM (SELECT CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END AS raw FROM raw_orders) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'product_category_name' AS column_name, raw,
    CASE WHEN length(raw) <= 60 THEN raw
         WHEN regexp_matches(substr(raw, 61), '\A +\z') THEN substr(raw, 1, 60) END AS value
  FROM (SELECT CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS raw FROM raw_products) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'product_name_length' AS column_name, raw,
    CASE WHEN length(raw) <= 11 THEN raw
         WHEN regexp_matches(substr(raw, 12), '\A +\z') THEN substr(raw, 1, 11) END AS value
  FROM (SELECT CASE WHEN product_name_length IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_name_length END AS raw FROM raw_products) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, raw,
    CASE WHEN length(raw) <= 5 THEN raw
         WHEN regexp_matches(substr(raw, 6), '\A +\z') THEN substr(raw, 1, 5) END AS value
  FROM (SELECT CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END AS raw FROM raw_sellers) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, 'seller_city' AS column_name, raw,
    CASE WHEN length(raw) <= 45 THEN raw
         WHEN regexp_matches(substr(raw, 46), '\A +\z') THEN substr(raw, 1, 45) END AS value
  FROM (SELECT CASE WHEN seller_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_city END AS raw FROM raw_sellers) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, 'seller_state' AS column_name, raw,
    CASE WHEN length(raw) <= 2 THEN raw
         WHEN regexp_matches(substr(raw, 3), '\A +\z') THEN substr(raw, 1, 2) END AS value
  FROM (SELECT CASE WHEN seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_state END AS raw FROM raw_sellers) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'product_category_name_translation' AS table_name, 'product_category_name' AS column_name, raw,
    CASE WHEN length(raw) <= 50 THEN raw
         WHEN regexp_matches(substr(raw, 51), '\A +\z') THEN substr(raw, 1, 50) END AS value
  FROM (SELECT CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS raw FROM raw_category_translation) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'product_category_name_translation' AS table_name, 'product_category_name_english' AS column_name, raw,
    CASE WHEN length(raw) <= 50 THEN raw
         WHEN regexp_matches(substr(raw, 51), '\A +\z') THEN substr(raw, 1, 50) END AS value
  FROM (SELECT CASE WHEN product_category_name_english IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name_english END AS raw FROM raw_category_translation) WHERE raw IS NOT NULL
