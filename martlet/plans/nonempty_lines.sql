-- Non-empty lines of the files directly inside corpus/.
WITH f AS (
  SELECT path, content, string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files WHERE regexp_full_match(path, 'corpus/[^/_.][^/]*')
), k AS (
  SELECT path, parts, len(parts) - CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$') THEN 1 ELSE 0 END AS n FROM f
), lines AS (
  SELECT path, CAST(i AS BIGINT) AS line_no, parts[i] AS value FROM (SELECT path, parts, unnest(range(1, n + 1)) AS i FROM k)
)
SELECT path, line_no, value FROM lines WHERE value <> ''
