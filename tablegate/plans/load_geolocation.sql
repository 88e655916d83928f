-- Accepted records of a tolerant load of geolocation, typed as declared.
WITH r_geolocation AS (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, src_file, src_row FROM raw_geolocation),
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
o_geolocation AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'None', 'column_name': NULL::VARCHAR} END) AS cause FROM k_geolocation)
SELECT t_0 AS geolocation_zip_code_prefix, t_1 AS geolocation_lat, t_2 AS geolocation_lng, t_3 AS geolocation_city, t_4 AS geolocation_state FROM o_geolocation WHERE cause IS NULL
