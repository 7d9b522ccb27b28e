-- Word counts of the files directly inside corpus/ (equal to the merge of older and newer files).
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest(list_filter(string_split_regex(regexp_replace(lower(content), '[^a-z1-9''\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g'), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: t <> '')) AS word FROM text_files WHERE regexp_full_match(path, 'corpus/[^/_.][^/]*'))
GROUP BY word
