-- Type a loader without a contract would infer per raw column.
SELECT 'customers' AS table_name, 'customer_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS x FROM raw_customers) WHERE x IS NOT NULL
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN customer_unique_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_unique_id END AS x FROM raw_customers) WHERE x IS NOT NULL
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END AS x FROM raw_customers) WHERE x IS NOT NULL
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN customer_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_city END AS x FROM raw_customers) WHERE x IS NOT NULL
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END AS x FROM raw_customers) WHERE x IS NOT NULL
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS x FROM raw_geolocation) WHERE x IS NOT NULL
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN geolocation_lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_lat END AS x FROM raw_geolocation) WHERE x IS NOT NULL
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN geolocation_lng IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_lng END AS x FROM raw_geolocation) WHERE x IS NOT NULL
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN geolocation_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_city END AS x FROM raw_geolocation) WHERE x IS NOT NULL
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN geolocation_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_state END AS x FROM raw_geolocation) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS x FROM raw_order_items) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_item_id END AS x FROM raw_order_items) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS x FROM raw_order_items) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS x FROM raw_order_items) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE shipping_limit_date END AS x FROM raw_order_items) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE price END AS x FROM raw_order_items) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE freight_value END AS x FROM raw_order_items) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS x FROM raw_order_payments) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_sequential END AS x FROM raw_order_payments) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END AS x FROM raw_order_payments) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_installments END AS x FROM raw_order_payments) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_value END AS x FROM raw_order_payments) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN review_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_id END AS x FROM raw_order_reviews) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS x FROM raw_order_reviews) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN review_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_score END AS x FROM raw_order_reviews) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN review_comment_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_title END AS x FROM raw_order_reviews) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN review_comment_message IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_message END AS x FROM raw_order_reviews) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_creation_date END AS x FROM raw_order_reviews) WHERE x IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_answer_timestamp END AS x FROM raw_order_reviews) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'customer_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_status' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_purchase_timestamp' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_purchase_timestamp END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_approved_at' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_approved_at END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_delivered_carrier_date' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_carrier_date END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_delivered_customer_date' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_customer_date END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_estimated_delivery_date' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_estimated_delivery_date END AS x FROM raw_orders) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_name_length' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_name_length IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_name_length END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_description_lenght IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_description_lenght END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_photos_qty IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_photos_qty END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_weight_g IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_weight_g END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_length_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_length_cm END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_height_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_height_cm END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_width_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_width_cm END AS x FROM raw_products) WHERE x IS NOT NULL
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS x FROM raw_sellers) WHERE x IS NOT NULL
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END AS x FROM raw_sellers) WHERE x IS NOT NULL
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN seller_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_city END AS x FROM raw_sellers) WHERE x IS NOT NULL
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_state END AS x FROM raw_sellers) WHERE x IS NOT NULL
UNION ALL
SELECT 'product_category_name_translation' AS table_name, 'product_category_name' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS x FROM raw_category_translation) WHERE x IS NOT NULL
UNION ALL
SELECT 'product_category_name_translation' AS table_name, 'product_category_name_english' AS column_name,
    CASE WHEN bool_and(regexp_matches(x, '\A[+-]?[0-9]+\z') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_matches(x, '\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z')) THEN 'double'
         WHEN bool_and(x IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type
  FROM (SELECT CASE WHEN product_category_name_english IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name_english END AS x FROM raw_category_translation) WHERE x IS NOT NULL
