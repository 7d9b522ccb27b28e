-- Frequencies of adjacent word pairs within a line, files directly inside corpus/.
WITH f AS (
  SELECT path, content, string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files WHERE regexp_full_match(path, 'corpus/[^/_.][^/]*')
), k AS (
  SELECT path, parts, len(parts) - CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$') THEN 1 ELSE 0 END AS n FROM f
), lines AS (
  SELECT path, CAST(i AS BIGINT) AS line_no, parts[i] AS value FROM (SELECT path, parts, unnest(range(1, n + 1)) AS i FROM k)
),
toks AS (SELECT list_filter(string_split_regex(regexp_replace(lower(value), '[^a-z1-9''\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: t <> '') AS t FROM lines)
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS word FROM toks)
GROUP BY word ORDER BY count DESC, word
