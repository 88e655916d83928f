-- Accepted records of a tolerant load of product_category_name_translation, typed as declared.
WITH r_translation AS (SELECT DISTINCT product_category_name, product_category_name_english, src_file, src_row FROM raw_category_translation),
n_translation AS (SELECT *, CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS n_0, CASE WHEN product_category_name_english IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name_english END AS n_1 FROM r_translation),
t_translation AS (SELECT *, CASE WHEN length(n_0) <= 50 THEN n_0 WHEN regexp_matches(substr(n_0, 51), '\A +\z') THEN substr(n_0, 1, 50) END AS t_0, CASE WHEN length(n_1) <= 50 THEN n_1 WHEN regexp_matches(substr(n_1, 51), '\A +\z') THEN substr(n_1, 1, 50) END AS t_1 FROM n_translation),
c_translation AS (SELECT *, CASE WHEN n_0 IS NOT NULL AND t_0 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(50)', 'column_name': 'product_category_name'}
      WHEN n_1 IS NOT NULL AND t_1 IS NULL THEN {'error_class': 'data', 'error_kind': 'type', 'rule': 'varchar(50)', 'column_name': 'product_category_name_english'}
      WHEN n_0 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'product_category_name'}
      WHEN n_1 IS NULL THEN {'error_class': 'integrity', 'error_kind': 'not_null', 'rule': 'not_null', 'column_name': 'product_category_name_english'} END AS pre FROM t_translation),
k_translation AS (SELECT *, CASE WHEN pre IS NULL AND t_0 IS NOT NULL AND t_1 IS NOT NULL THEN row_number() OVER (PARTITION BY pre IS NULL AND t_0 IS NOT NULL AND t_1 IS NOT NULL, t_0, t_1 ORDER BY src_file, src_row) END AS rn FROM c_translation),
o_translation AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'unique_category_pair', 'column_name': NULL::VARCHAR} END) AS cause FROM k_translation)
SELECT t_0 AS product_category_name, t_1 AS product_category_name_english FROM o_translation WHERE cause IS NULL
