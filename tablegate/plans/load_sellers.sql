-- Accepted records of a tolerant load of sellers, typed as declared.
WITH r_sellers AS (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state, src_file, src_row FROM raw_sellers),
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
o_sellers AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__sellers', 'column_name': NULL::VARCHAR} END) AS cause FROM k_sellers)
SELECT t_0 AS seller_id, t_1 AS seller_zip_code_prefix, t_2 AS seller_city, t_3 AS seller_state FROM o_sellers WHERE cause IS NULL
