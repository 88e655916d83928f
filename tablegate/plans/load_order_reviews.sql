-- Accepted records of a tolerant load of order_reviews, typed as declared.
WITH r_order_reviews AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp, src_file, src_row FROM raw_order_reviews),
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
o_order_reviews AS (SELECT *, coalesce(pre, CASE WHEN rn > 1 THEN {'error_class': 'integrity', 'error_kind': 'unique', 'rule': 'PK__order_reviews', 'column_name': NULL::VARCHAR} END) AS cause FROM k_order_reviews)
SELECT t_0 AS review_id, t_1 AS order_id, t_2 AS review_score, t_3 AS review_comment_title, t_4 AS review_comment_message, t_5 AS review_creation_date, t_6 AS review_answer_timestamp FROM o_order_reviews WHERE cause IS NULL
