, files AS (
  SELECT feed, file_name, modified_at, string_split(header, ',') AS names FROM feed_files
), base AS (
  SELECT feed, arg_min(names, (modified_at, file_name)) AS base FROM files GROUP BY feed
)
SELECT f.file_name, f.feed, f.modified_at,
  array_to_string(list_filter(f.names, lambda n: NOT list_contains(b.base, n)), ',') AS added_columns,
  array_to_string(list_filter(b.base, lambda n: NOT list_contains(f.names, n)), ',') AS missing_columns,
  list_filter(f.names, lambda n: list_contains(b.base, n)) <> list_filter(b.base, lambda n: list_contains(f.names, n)) AS reordered
FROM files f JOIN base b ON f.feed = b.feed
WHERE f.names <> b.base
