-- The phrases of two and three words in each language's documents, ranked by how far their words belong together.
-- Counts every phrase length on its own.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, row_number() OVER () AS piece, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS part
    FROM documents
), words AS (
    SELECT lang, list_filter(regexp_split_to_array(part, '[\x20\x09]+'), lambda word: word <> '') AS words FROM pieces
), spans AS (
    SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS first FROM words, (SELECT unnest([1, 2, 3]) AS size)
), counts AS (
    SELECT lang, words[first:first + size - 1] AS words, count(*) AS count FROM spans GROUP BY ALL
), candidates AS (
    SELECT lang, words, count AS a FROM counts WHERE len(words) > 1 AND count >= 10
), cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS cut FROM candidates
), scored AS (
    SELECT c.lang, c.words, c.a, c.cut, l.count AS l, r.count AS r,
           (1000000::HUGEINT * c.a * c.a // (l.count::HUGEINT * r.count))::BIGINT AS score
    FROM cuts c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[1:c.cut]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[c.cut + 1:]
), weakest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, cut) = 1
), covered AS (
    SELECT DISTINCT s.lang, s.words FROM candidates s
    JOIN candidates o ON o.lang = s.lang AND len(s.words) = 2 AND len(o.words) = 3
        AND (o.words[1:2] = s.words OR o.words[2:3] = s.words) AND 100 * o.a >= 50 * s.a
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM words GROUP BY lang
)
SELECT w.lang, row_number() OVER (PARTITION BY w.lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM weakest w JOIN totals t ON t.lang = w.lang
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.lang = w.lang AND c.words = w.words)
QUALIFY rank <= 2000
