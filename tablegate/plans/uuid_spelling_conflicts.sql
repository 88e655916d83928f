-- Key ids written in two or more spellings within one table.
WITH v AS (
  SELECT DISTINCT 'customers' AS table_name, src_file, src_row, CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS raw FROM raw_customers
  UNION ALL SELECT DISTINCT 'orders' AS table_name, src_file, src_row, CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS raw FROM raw_orders
  UNION ALL SELECT DISTINCT 'order_payments' AS table_name, src_file, src_row, CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS raw FROM raw_order_payments
  UNION ALL SELECT DISTINCT 'order_reviews' AS table_name, src_file, src_row, CASE WHEN review_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_id END AS raw FROM raw_order_reviews
  UNION ALL SELECT DISTINCT 'products' AS table_name, src_file, src_row, CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS raw FROM raw_products
  UNION ALL SELECT DISTINCT 'sellers' AS table_name, src_file, src_row, CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS raw FROM raw_sellers
), k AS (
  SELECT table_name, src_file, src_row, raw,
         lower(replace(replace(replace(raw, '-', ''), '{', ''), '}', '')) AS x
  FROM v WHERE raw IS NOT NULL AND regexp_matches(raw, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z')
), c AS (
  SELECT table_name, substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4) || '-' || substr(x, 21, 12) AS key_value, raw, src_file, src_row FROM k
)
SELECT table_name, key_value, list_sort(list(DISTINCT raw)) AS spellings, count(DISTINCT (src_file, src_row)) AS n_rows
FROM c GROUP BY table_name, key_value HAVING count(DISTINCT raw) >= 2
