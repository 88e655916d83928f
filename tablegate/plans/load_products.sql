-- Accepted records of a tolerant load of products, typed as declared.
WITH r_products AS (SELECT DISTINCT product_id, product_category_name, product_name_length, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, src_file, src_row FROM raw_products),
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
o_products AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__products', 'column_name': NULL::VARCHAR} END) AS cause FROM k_products)
SELECT t_0 AS product_id, t_1 AS product_category_name, t_2 AS product_name_length, t_3 AS product_description_lenght, t_4 AS product_photos_qty, t_5 AS product_weight_g, t_6 AS product_length_cm, t_7 AS product_height_cm, t_8 AS product_width_cm FROM o_products WHERE cause IS NULL
