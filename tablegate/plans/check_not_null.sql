-- Required columns empty after normalization, per distinct record.
SELECT DISTINCT 'customers' AS table_name, src_file, src_row, 'customer_id' AS column_name FROM raw_customers WHERE CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, src_file, src_row, 'customer_unique_id' AS column_name FROM raw_customers WHERE CASE WHEN customer_unique_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_unique_id END IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, src_file, src_row, 'customer_zip_code_prefix' AS column_name FROM raw_customers WHERE CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, src_file, src_row, 'order_id' AS column_name FROM raw_order_items WHERE CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, src_file, src_row, 'order_item_id' AS column_name FROM raw_order_items WHERE CASE WHEN order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_item_id END IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, src_file, src_row, 'product_id' AS column_name FROM raw_order_items WHERE CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, src_file, src_row, 'seller_id' AS column_name FROM raw_order_items WHERE CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, src_file, src_row, 'shipping_limit_date' AS column_name FROM raw_order_items WHERE CASE WHEN shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE shipping_limit_date END IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, src_file, src_row, 'price' AS column_name FROM raw_order_items WHERE CASE WHEN price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE price END IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, src_file, src_row, 'freight_value' AS column_name FROM raw_order_items WHERE CASE WHEN freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE freight_value END IS NULL
UNION ALL
SELECT DISTINCT 'order_payments' AS table_name, src_file, src_row, 'order_id' AS column_name FROM raw_order_payments WHERE CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END IS NULL
UNION ALL
SELECT DISTINCT 'order_payments' AS table_name, src_file, src_row, 'payment_sequential' AS column_name FROM raw_order_payments WHERE CASE WHEN payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_sequential END IS NULL
UNION ALL
SELECT DISTINCT 'order_payments' AS table_name, src_file, src_row, 'payment_type' AS column_name FROM raw_order_payments WHERE CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END IS NULL
UNION ALL
SELECT DISTINCT 'order_payments' AS table_name, src_file, src_row, 'payment_installments' AS column_name FROM raw_order_payments WHERE CASE WHEN payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_installments END IS NULL
UNION ALL
SELECT DISTINCT 'order_payments' AS table_name, src_file, src_row, 'payment_value' AS column_name FROM raw_order_payments WHERE CASE WHEN payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_value END IS NULL
UNION ALL
SELECT DISTINCT 'order_reviews' AS table_name, src_file, src_row, 'review_id' AS column_name FROM raw_order_reviews WHERE CASE WHEN review_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_id END IS NULL
UNION ALL
SELECT DISTINCT 'order_reviews' AS table_name, src_file, src_row, 'order_id' AS column_name FROM raw_order_reviews WHERE CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END IS NULL
UNION ALL
SELECT DISTINCT 'order_reviews' AS table_name, src_file, src_row, 'review_score' AS column_name FROM raw_order_reviews WHERE CASE WHEN review_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_score END IS NULL
UNION ALL
SELECT DISTINCT 'order_reviews' AS table_name, src_file, src_row, 'review_creation_date' AS column_name FROM raw_order_reviews WHERE CASE WHEN review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_creation_date END IS NULL
UNION ALL
SELECT DISTINCT 'order_reviews' AS table_name, src_file, src_row, 'review_answer_timestamp' AS column_name FROM raw_order_reviews WHERE CASE WHEN review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_answer_timestamp END IS NULL
UNION ALL
SELECT DISTINCT 'orders' AS table_name, src_file, src_row, 'order_id' AS column_name FROM raw_orders WHERE CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END IS NULL
UNION ALL
SELECT DISTINCT 'orders' AS table_name, src_file, src_row, 'customer_id' AS column_name FROM raw_orders WHERE CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END IS NULL
UNION ALL
SELECT DISTINCT 'orders' AS table_name, src_file, src_row, 'order_status' AS column_name FROM raw_orders WHERE CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END IS NULL
UNION ALL
SELECT DISTINCT 'orders' AS table_name, src_file, src_row, 'order_purchase_timestamp' AS column_name FROM raw_orders WHERE CASE WHEN order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_purchase_timestamp END IS NULL
UNION ALL
SELECT DISTINCT 'orders' AS table_name, src_file, src_row, 'order_estimated_delivery_date' AS column_name FROM raw_orders WHERE CASE WHEN order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_estimated_delivery_date END IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, src_file, src_row, 'product_id' AS column_name FROM raw_products WHERE CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END IS NULL
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, src_file, src_row, 'seller_id' AS column_name FROM raw_sellers WHERE CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END IS NULL
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, src_file, src_row, 'seller_zip_code_prefix' AS column_name FROM raw_sellers WHERE CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END IS NULL
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, src_file, src_row, 'seller_city' AS column_name FROM raw_sellers WHERE CASE WHEN seller_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_city END IS NULL
UNION ALL
SELECT DISTINCT 'sellers' AS table_name, src_file, src_row, 'seller_state' AS column_name FROM raw_sellers WHERE CASE WHEN seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_state END IS NULL
UNION ALL
SELECT DISTINCT 'product_category_name_translation' AS table_name, src_file, src_row, 'product_category_name' AS column_name FROM raw_category_translation WHERE CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END IS NULL
UNION ALL
SELECT DISTINCT 'product_category_name_translation' AS table_name, src_file, src_row, 'product_category_name_english' AS column_name FROM raw_category_translation WHERE CASE WHEN product_category_name_english IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name_english END IS NULL
