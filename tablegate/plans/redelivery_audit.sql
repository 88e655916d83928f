-- File names delivered more than once, first delivery and whether all bodies are equal.
SELECT file_name, count(*) AS deliveries, arg_min(file_id, (received_at, file_id)) AS first_file_id,
       count(DISTINCT body) = 1 AS same_body
FROM landing_files GROUP BY file_name HAVING count(*) >= 2
