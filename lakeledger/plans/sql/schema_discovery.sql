, cols AS (
  SELECT feed, file_name, modified_at, u.column_name, u.pos
  FROM feed_files, unnest(string_split(header, ',')) WITH ORDINALITY AS u(column_name, pos)
), firsts AS (
  SELECT feed, column_name, arg_min(file_name, (modified_at, file_name)) AS first_file,
    min((modified_at, file_name)) AS first_order, arg_min(pos, (modified_at, file_name)) AS first_pos,
    count(DISTINCT file_name) AS files_with_column
  FROM cols GROUP BY feed, column_name
)
SELECT feed, column_name,
  CAST(row_number() OVER (PARTITION BY feed ORDER BY first_order, first_pos) AS INTEGER) AS position,
  first_file, files_with_column
FROM firsts
