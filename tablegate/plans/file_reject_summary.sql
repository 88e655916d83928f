-- Records and rejects per landing file of each raw table.
WITH r_customers AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, src_file, src_row FROM raw_customers),
n_customers AS (SELECT *, CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS n_0, CASE WHEN customer_unique_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_unique_id END AS n_1, CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END AS n_2, CASE WHEN customer_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_city END AS n_3, CASE WHEN customer_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_state END AS n_4 FROM r_customers),
t_customers AS (SELECT *, CASE WHEN regexp_matches(n_0, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_0, CASE WHEN regexp_matches(n_1, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_1, CASE WHEN length(n_2) <= 5 THEN n_2 WHEN regexp_matches(substr(n_2, 6), '\A +\z') THEN substr(n_2, 1, 5) END AS t_2, CASE WHEN length(n_3) <= 32 THEN n_3 WHEN regexp_matches(substr(n_3, 33), '\A +\z') THEN substr(n_3, 1, 32) END AS t_3, CASE WHEN length(n_4) <= 2 THEN n_4 WHEN regexp_matches(substr(n_4, 3), '\A +\z') THEN substr(n_4, 1, 2) END AS t_4 FROM n_customers),
c_customers AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'customer_id'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'customer_unique_id'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(5)', 'column_name': 'customer_zip_code_prefix'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(32)', 'column_name': 'customer_city'}
      WHEN n_4 IS NOT NULL AND t_4 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(2)', 'column_name': 'customer_state'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'customer_id'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'customer_unique_id'}
      WHEN n_2 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'customer_zip_code_prefix'}
      WHEN (t_4 IS NOT NULL AND NOT regexp_matches(t_4, '\A[A-Z]{2}\z')) THEN {'error_class': 'integrity', 'error_kind': 'check', 'rule': 'customer_state_format', 'column_name': 'customer_state'}
      WHEN (t_2 IS NOT NULL AND NOT regexp_matches(t_2, '\A[0-9]{4,5}\z')) THEN {'error_class': 'integrity', 'error_kind': 'check', 'rule': 'customer_zip_code_prefix_valid', 'column_name': 'customer_zip_code_prefix'} END AS pre FROM t_customers),
k_customers AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL, t_0 ORDER BY src_file, src_row) END AS rn FROM c_customers),
o_customers AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__customers', 'column_name': NULL::VARCHAR} END) AS cause FROM k_customers),
r_geolocation AS (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, src_file, src_row FROM raw_geolocation),
n_geolocation AS (SELECT *, CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS n_0, CASE WHEN geolocation_lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_lat END AS n_1, CASE WHEN geolocation_lng IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_lng END AS n_2, CASE WHEN geolocation_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_city END AS n_3, CASE WHEN geolocation_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_state END AS n_4 FROM r_geolocation),
t_geolocation AS (SELECT *, CASE WHEN length(n_0) <= 5 THEN n_0 WHEN regexp_matches(substr(n_0, 6), '\A +\z') THEN substr(n_0, 1, 5) END AS t_0, CASE WHEN regexp_matches(n_1, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_1) AS DECIMAL(15,10)) END AS t_1, CASE WHEN regexp_matches(n_2, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_2) AS DECIMAL(15,10)) END AS t_2, CASE WHEN length(n_3) <= 38 THEN n_3 WHEN regexp_matches(substr(n_3, 39), '\A +\z') THEN substr(n_3, 1, 38) END AS t_3, CASE WHEN length(n_4) <= 2 THEN n_4 WHEN regexp_matches(substr(n_4, 3), '\A +\z') THEN substr(n_4, 1, 2) END AS t_4 FROM n_geolocation),
c_geolocation AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(5)', 'column_name': 'geolocation_zip_code_prefix'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'numeric(15,10)', 'column_name': 'geolocation_lat'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'numeric(15,10)', 'column_name': 'geolocation_lng'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(38)', 'column_name': 'geolocation_city'}
      WHEN n_4 IS NOT NULL AND t_4 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(2)', 'column_name': 'geolocation_state'}
      WHEN (t_4 IS NOT NULL AND NOT regexp_matches(t_4, '\A[A-Z]{2}\z')) THEN {'error_class': 'integrity', 'error_kind': 'check', 'rule': 'geolocation_state_format', 'column_name': 'geolocation_state'}
      WHEN (t_0 IS NOT NULL AND NOT regexp_matches(t_0, '\A[0-9]{4,5}\z')) THEN {'error_class': 'integrity', 'error_kind': 'check', 'rule': 'geolocation_zip_code_prefix_valid', 'column_name': 'geolocation_zip_code_prefix'} END AS pre FROM t_geolocation),
k_geolocation AS (SELECT *, NULL AS rn FROM c_geolocation),
o_geolocation AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'None', 'column_name': NULL::VARCHAR} END) AS cause FROM k_geolocation),
r_order_items AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, src_file, src_row FROM raw_order_items),
n_order_items AS (SELECT *, CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS n_0, CASE WHEN order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_item_id END AS n_1, CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS n_2, CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS n_3, CASE WHEN shipping_limit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE shipping_limit_date END AS n_4, CASE WHEN price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE price END AS n_5, CASE WHEN freight_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE freight_value END AS n_6 FROM r_order_items),
t_order_items AS (SELECT *, CASE WHEN regexp_matches(n_0, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_0, CAST(CASE WHEN (CASE WHEN regexp_matches(n_1, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_1) AS DECIMAL(38,0)) END) BETWEEN -32768 AND 32767 THEN (CASE WHEN regexp_matches(n_1, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_1) AS DECIMAL(38,0)) END) END AS SMALLINT) AS t_1, CASE WHEN regexp_matches(n_2, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_2, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_2, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_2, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_2, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_2, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_2, CASE WHEN regexp_matches(n_3, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_3, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_3, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_3, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_3, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_3, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_3, CASE WHEN regexp_matches(n_4, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_4 AS TIMESTAMP) END AS t_4, CASE WHEN regexp_matches(n_5, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_5) AS DECIMAL(8,2)) END AS t_5, CASE WHEN regexp_matches(n_6, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_6) AS DECIMAL(8,2)) END AS t_6 FROM n_order_items),
c_order_items AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'order_id'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'smallint', 'column_name': 'order_item_id'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'product_id'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'seller_id'}
      WHEN n_4 IS NOT NULL AND t_4 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'shipping_limit_date'}
      WHEN n_5 IS NOT NULL AND t_5 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'decimal(8,2)', 'column_name': 'price'}
      WHEN n_6 IS NOT NULL AND t_6 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'decimal(8,2)', 'column_name': 'freight_value'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_id'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_item_id'}
      WHEN n_2 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'product_id'}
      WHEN n_3 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'seller_id'}
      WHEN n_4 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'shipping_limit_date'}
      WHEN n_5 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'price'}
      WHEN n_6 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'freight_value'} END AS pre FROM t_order_items),
k_order_items AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL AND t_1 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL AND t_1 IS NOT NULL, t_0, t_1 ORDER BY src_file, src_row) END AS rn FROM c_order_items),
o_order_items AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__order_items', 'column_name': NULL::VARCHAR} END) AS cause FROM k_order_items),
r_order_payments AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value, src_file, src_row FROM raw_order_payments),
n_order_payments AS (SELECT *, CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS n_0, CASE WHEN payment_sequential IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_sequential END AS n_1, CASE WHEN payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_type END AS n_2, CASE WHEN payment_installments IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_installments END AS n_3, CASE WHEN payment_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_value END AS n_4 FROM r_order_payments),
t_order_payments AS (SELECT *, CASE WHEN regexp_matches(n_0, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_0, CAST(CASE WHEN (CASE WHEN regexp_matches(n_1, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_1) AS DECIMAL(38,0)) END) BETWEEN -32768 AND 32767 THEN (CASE WHEN regexp_matches(n_1, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_1) AS DECIMAL(38,0)) END) END AS SMALLINT) AS t_1, CASE WHEN length(n_2) <= 11 THEN n_2 WHEN regexp_matches(substr(n_2, 12), '\A +\z') THEN substr(n_2, 1, 11) END AS t_2, CAST(CASE WHEN (CASE WHEN regexp_matches(n_3, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_3) AS DECIMAL(38,0)) END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN regexp_matches(n_3, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_3) AS DECIMAL(38,0)) END) END AS INTEGER) AS t_3, CASE WHEN regexp_matches(n_4, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_4) AS DECIMAL(8,2)) END AS t_4 FROM n_order_payments),
c_order_payments AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'order_id'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'smallint', 'column_name': 'payment_sequential'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(11)', 'column_name': 'payment_type'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'int', 'column_name': 'payment_installments'}
      WHEN n_4 IS NOT NULL AND t_4 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'decimal(8,2)', 'column_name': 'payment_value'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_id'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'payment_sequential'}
      WHEN n_2 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'payment_type'}
      WHEN n_3 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'payment_installments'}
      WHEN n_4 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'payment_value'} END AS pre FROM t_order_payments),
k_order_payments AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL, t_0 ORDER BY src_file, src_row) END AS rn FROM c_order_payments),
o_order_payments AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__order_payments', 'column_name': NULL::VARCHAR} END) AS cause FROM k_order_payments),
r_order_reviews AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp, src_file, src_row FROM raw_order_reviews),
n_order_reviews AS (SELECT *, CASE WHEN review_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_id END AS n_0, CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS n_1, CASE WHEN review_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_score END AS n_2, CASE WHEN review_comment_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_title END AS n_3, CASE WHEN review_comment_message IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_comment_message END AS n_4, CASE WHEN review_creation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_creation_date END AS n_5, CASE WHEN review_answer_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE review_answer_timestamp END AS n_6 FROM r_order_reviews),
t_order_reviews AS (SELECT *, CASE WHEN regexp_matches(n_0, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_0, CASE WHEN regexp_matches(n_1, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_1, CAST(CASE WHEN (CASE WHEN regexp_matches(n_2, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_2) AS DECIMAL(38,0)) END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN regexp_matches(n_2, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_2) AS DECIMAL(38,0)) END) END AS INTEGER) AS t_2, CASE WHEN length(n_3) <= 50 THEN n_3 WHEN regexp_matches(substr(n_3, 51), '\A +\z') THEN substr(n_3, 1, 50) END AS t_3, CASE WHEN length(n_4) <= 255 THEN n_4 WHEN regexp_matches(substr(n_4, 256), '\A +\z') THEN substr(n_4, 1, 255) END AS t_4, CASE WHEN regexp_matches(n_5, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_5 AS TIMESTAMP) END AS t_5, CASE WHEN regexp_matches(n_6, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_6 AS TIMESTAMP) END AS t_6 FROM n_order_reviews),
c_order_reviews AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'review_id'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'order_id'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'int', 'column_name': 'review_score'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(50)', 'column_name': 'review_comment_title'}
      WHEN n_4 IS NOT NULL AND t_4 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(255)', 'column_name': 'review_comment_message'}
      WHEN n_5 IS NOT NULL AND t_5 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'review_creation_date'}
      WHEN n_6 IS NOT NULL AND t_6 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'review_answer_timestamp'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'review_id'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_id'}
      WHEN n_2 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'review_score'}
      WHEN n_5 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'review_creation_date'}
      WHEN n_6 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'review_answer_timestamp'}
      WHEN (t_2 IS NOT NULL AND NOT (t_2 BETWEEN 1 AND 5)) THEN {'error_class': 'integrity', 'error_kind': 'check', 'rule': 'review_score', 'column_name': 'review_score'} END AS pre FROM t_order_reviews),
k_order_reviews AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL, t_0 ORDER BY src_file, src_row) END AS rn FROM c_order_reviews),
o_order_reviews AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__order_reviews', 'column_name': NULL::VARCHAR} END) AS cause FROM k_order_reviews),
r_orders AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, src_file, src_row FROM raw_orders),
n_orders AS (SELECT *, CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS n_0, CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS n_1, CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END AS n_2, CASE WHEN order_purchase_timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_purchase_timestamp END AS n_3, CASE WHEN order_approved_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_approved_at END AS n_4, CASE WHEN order_delivered_carrier_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_carrier_date END AS n_5, CASE WHEN order_delivered_customer_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_delivered_customer_date END AS n_6, CASE WHEN order_estimated_delivery_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_estimated_delivery_date END AS n_7 FROM r_orders),
t_orders AS (SELECT *, CASE WHEN regexp_matches(n_0, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_0, CASE WHEN regexp_matches(n_1, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_1, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_1, CASE WHEN length(n_2) <= 11 THEN n_2 WHEN regexp_matches(substr(n_2, 12), '\A +\z') THEN substr(n_2, 1, 11) END AS t_2, CASE WHEN regexp_matches(n_3, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_3 AS TIMESTAMP) END AS t_3, CASE WHEN regexp_matches(n_4, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_4 AS TIMESTAMP) END AS t_4, CASE WHEN regexp_matches(n_5, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_5 AS TIMESTAMP) END AS t_5, CASE WHEN regexp_matches(n_6, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_6 AS TIMESTAMP) END AS t_6, CASE WHEN regexp_matches(n_7, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z') THEN TRY_CAST(n_7 AS TIMESTAMP) END AS t_7 FROM n_orders),
c_orders AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'order_id'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'customer_id'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(11)', 'column_name': 'order_status'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'order_purchase_timestamp'}
      WHEN n_4 IS NOT NULL AND t_4 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'order_approved_at'}
      WHEN n_5 IS NOT NULL AND t_5 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'order_delivered_carrier_date'}
      WHEN n_6 IS NOT NULL AND t_6 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'order_delivered_customer_date'}
      WHEN n_7 IS NOT NULL AND t_7 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'timestamp', 'column_name': 'order_estimated_delivery_date'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_id'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'customer_id'}
      WHEN n_2 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_status'}
      WHEN n_3 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_purchase_timestamp'}
      WHEN n_7 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'order_estimated_delivery_date'} END AS pre FROM t_orders),
k_orders AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL, t_0 ORDER BY src_file, src_row) END AS rn FROM c_orders),
o_orders AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__orders', 'column_name': NULL::VARCHAR} END) AS cause FROM k_orders),
r_products AS (SELECT DISTINCT product_id, product_category_name, product_name_length, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, src_file, src_row FROM raw_products),
n_products AS (SELECT *, CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS n_0, CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS n_1, CASE WHEN product_name_length IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_name_length END AS n_2, CASE WHEN product_description_lenght IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_description_lenght END AS n_3, CASE WHEN product_photos_qty IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_photos_qty END AS n_4, CASE WHEN product_weight_g IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_weight_g END AS n_5, CASE WHEN product_length_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_length_cm END AS n_6, CASE WHEN product_height_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_height_cm END AS n_7, CASE WHEN product_width_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_width_cm END AS n_8 FROM r_products),
t_products AS (SELECT *, CASE WHEN regexp_matches(n_0, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_0, CASE WHEN length(n_1) <= 60 THEN n_1 WHEN regexp_matches(substr(n_1, 61), '\A +\z') THEN substr(n_1, 1, 60) END AS t_1, CASE WHEN length(n_2) <= 11 THEN n_2 WHEN regexp_matches(substr(n_2, 12), '\A +\z') THEN substr(n_2, 1, 11) END AS t_2, CAST(CASE WHEN (CASE WHEN regexp_matches(n_3, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_3) AS DECIMAL(38,0)) END) BETWEEN -32768 AND 32767 THEN (CASE WHEN regexp_matches(n_3, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_3) AS DECIMAL(38,0)) END) END AS SMALLINT) AS t_3, CAST(CASE WHEN (CASE WHEN regexp_matches(n_4, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_4) AS DECIMAL(38,0)) END) BETWEEN -32768 AND 32767 THEN (CASE WHEN regexp_matches(n_4, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_4) AS DECIMAL(38,0)) END) END AS SMALLINT) AS t_4, CAST(CASE WHEN (CASE WHEN regexp_matches(n_5, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_5) AS DECIMAL(38,0)) END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN regexp_matches(n_5, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_5) AS DECIMAL(38,0)) END) END AS INTEGER) AS t_5, CAST(CASE WHEN (CASE WHEN regexp_matches(n_6, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_6) AS DECIMAL(38,0)) END) BETWEEN -32768 AND 32767 THEN (CASE WHEN regexp_matches(n_6, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_6) AS DECIMAL(38,0)) END) END AS SMALLINT) AS t_6, CAST(CASE WHEN (CASE WHEN regexp_matches(n_7, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_7) AS DECIMAL(38,0)) END) BETWEEN -32768 AND 32767 THEN (CASE WHEN regexp_matches(n_7, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_7) AS DECIMAL(38,0)) END) END AS SMALLINT) AS t_7, CAST(CASE WHEN (CASE WHEN regexp_matches(n_8, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_8) AS DECIMAL(38,0)) END) BETWEEN -32768 AND 32767 THEN (CASE WHEN regexp_matches(n_8, '\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z') THEN TRY_CAST(trim(n_8) AS DECIMAL(38,0)) END) END AS SMALLINT) AS t_8 FROM n_products),
c_products AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'product_id'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(60)', 'column_name': 'product_category_name'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(11)', 'column_name': 'product_name_length'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'smallint', 'column_name': 'product_description_lenght'}
      WHEN n_4 IS NOT NULL AND t_4 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'smallint', 'column_name': 'product_photos_qty'}
      WHEN n_5 IS NOT NULL AND t_5 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'int', 'column_name': 'product_weight_g'}
      WHEN n_6 IS NOT NULL AND t_6 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'smallint', 'column_name': 'product_length_cm'}
      WHEN n_7 IS NOT NULL AND t_7 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'smallint', 'column_name': 'product_height_cm'}
      WHEN n_8 IS NOT NULL AND t_8 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'smallint', 'column_name': 'product_width_cm'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'product_id'} END AS pre FROM t_products),
k_products AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL, t_0 ORDER BY src_file, src_row) END AS rn FROM c_products),
o_products AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__products', 'column_name': NULL::VARCHAR} END) AS cause FROM k_products),
r_sellers AS (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state, src_file, src_row FROM raw_sellers),
n_sellers AS (SELECT *, CASE WHEN seller_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_id END AS n_0, CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END AS n_1, CASE WHEN seller_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_city END AS n_2, CASE WHEN seller_state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_state END AS n_3 FROM r_sellers),
t_sellers AS (SELECT *, CASE WHEN regexp_matches(n_0, '\A(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})\z') THEN substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 1, 8) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 9, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 13, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 17, 4) || '-' || substr(lower(replace(replace(replace(n_0, '-', ''), '{', ''), '}', '')), 21, 12) END AS t_0, CASE WHEN length(n_1) <= 5 THEN n_1 WHEN regexp_matches(substr(n_1, 6), '\A +\z') THEN substr(n_1, 1, 5) END AS t_1, CASE WHEN length(n_2) <= 45 THEN n_2 WHEN regexp_matches(substr(n_2, 46), '\A +\z') THEN substr(n_2, 1, 45) END AS t_2, CASE WHEN length(n_3) <= 2 THEN n_3 WHEN regexp_matches(substr(n_3, 3), '\A +\z') THEN substr(n_3, 1, 2) END AS t_3 FROM n_sellers),
c_sellers AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'uuid', 'column_name': 'seller_id'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(5)', 'column_name': 'seller_zip_code_prefix'}
      WHEN n_2 IS NOT NULL AND t_2 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(45)', 'column_name': 'seller_city'}
      WHEN n_3 IS NOT NULL AND t_3 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(2)', 'column_name': 'seller_state'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'seller_id'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'seller_zip_code_prefix'}
      WHEN n_2 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'seller_city'}
      WHEN n_3 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'seller_state'}
      WHEN (t_3 IS NOT NULL AND NOT regexp_matches(t_3, '\A[A-Z]{2}\z')) THEN {'error_class': 'integrity', 'error_kind': 'check', 'rule': 'seller_state_format', 'column_name': 'seller_state'}
      WHEN (t_1 IS NOT NULL AND NOT regexp_matches(t_1, '\A[0-9]{4,5}\z')) THEN {'error_class': 'integrity', 'error_kind': 'check', 'rule': 'seller_zip_code_prefix_valid', 'column_name': 'seller_zip_code_prefix'} END AS pre FROM t_sellers),
k_sellers AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL, t_0 ORDER BY src_file, src_row) END AS rn FROM c_sellers),
o_sellers AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__sellers', 'column_name': NULL::VARCHAR} END) AS cause FROM k_sellers),
r_translation AS (SELECT DISTINCT product_category_name, product_category_name_english, src_file, src_row FROM raw_category_translation),
n_translation AS (SELECT *, CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS n_0, CASE WHEN product_category_name_english IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name_english END AS n_1 FROM r_translation),
t_translation AS (SELECT *, CASE WHEN length(n_0) <= 50 THEN n_0 WHEN regexp_matches(substr(n_0, 51), '\A +\z') THEN substr(n_0, 1, 50) END AS t_0, CASE WHEN length(n_1) <= 50 THEN n_1 WHEN regexp_matches(substr(n_1, 51), '\A +\z') THEN substr(n_1, 1, 50) END AS t_1 FROM n_translation),
c_translation AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(50)', 'column_name': 'product_category_name'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(50)', 'column_name': 'product_category_name_english'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'product_category_name'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'product_category_name_english'} END AS pre FROM t_translation),
k_translation AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL AND t_1 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL AND t_1 IS NOT NULL, t_0, t_1 ORDER BY src_file, src_row) END AS rn FROM c_translation),
o_translation AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'unique_category_pair', 'column_name': NULL::VARCHAR} END) AS cause FROM k_translation),
rec AS (
SELECT 'customers' AS table_name, src_file, cause FROM o_customers
UNION ALL
SELECT 'geolocation' AS table_name, src_file, cause FROM o_geolocation
UNION ALL
SELECT 'order_items' AS table_name, src_file, cause FROM o_order_items
UNION ALL
SELECT 'order_payments' AS table_name, src_file, cause FROM o_order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, src_file, cause FROM o_order_reviews
UNION ALL
SELECT 'orders' AS table_name, src_file, cause FROM o_orders
UNION ALL
SELECT 'products' AS table_name, src_file, cause FROM o_products
UNION ALL
SELECT 'sellers' AS table_name, src_file, cause FROM o_sellers
UNION ALL
SELECT 'product_category_name_translation' AS table_name, src_file, cause FROM o_translation
)
SELECT table_name, src_file, count(*) AS records, count(cause) AS rejected, count(cause) = 0 AS clean FROM rec GROUP BY ALL
