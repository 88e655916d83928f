-- Accepted records of a tolerant load of order_items, typed as declared.
WITH r_order_items AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, src_file, src_row FROM raw_order_items),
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
o_order_items AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__order_items', 'column_name': NULL::VARCHAR} END) AS cause FROM k_order_items)
SELECT t_0 AS order_id, t_1 AS order_item_id, t_2 AS product_id, t_3 AS seller_id, t_4 AS shipping_limit_date, t_5 AS price, t_6 AS freight_value FROM o_order_items WHERE cause IS NULL
