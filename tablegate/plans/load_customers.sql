-- Accepted records of a tolerant load of customers, typed as declared.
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
o_customers AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__customers', 'column_name': NULL::VARCHAR} END) AS cause FROM k_customers)
SELECT t_0 AS customer_id, t_1 AS customer_unique_id, t_2 AS customer_zip_code_prefix, t_3 AS customer_city, t_4 AS customer_state FROM o_customers WHERE cause IS NULL
