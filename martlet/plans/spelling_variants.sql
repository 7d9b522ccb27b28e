-- Words of the folder that are one slip away from a word occurring ten times as often, with the most frequent such word.
WITH words AS (
  SELECT word, CAST(COUNT(*) AS BIGINT) AS n FROM (
    SELECT unnest(regexp_split_to_array(regexp_replace(lower(content), '[^a-z1-9''\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'),
      '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
    FROM text_files WHERE regexp_matches(path, '^corpus/[^/_.][^/]*$'))
  WHERE length(word) >= 4 GROUP BY word
)
SELECT a.word, a.n, arg_min(b.word, (-b.n, b.word)), max(b.n)
FROM words a JOIN words b ON b.n >= 10 * a.n AND abs(length(a.word) - length(b.word)) <= 1 AND damerau_levenshtein(a.word, b.word) = 1
GROUP BY a.word, a.n
