WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), grams AS (
    SELECT *, lag(word) OVER text AS one_back, lag(word, 2) OVER text AS two_back
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS ones,
        count(one_back) OVER (PARTITION BY one_back, word)
            - count(one_back) OVER (PARTITION BY one_back, word, doc_id) AS twos,
        count(two_back) OVER (PARTITION BY two_back, one_back, word)
            - count(two_back) OVER (PARTITION BY two_back, one_back, word, doc_id) AS threes
    FROM grams
), scored AS (
    SELECT doc_id, ones,
        least(place, 2) - CASE WHEN threes > 0 THEN 2 WHEN twos > 0 THEN 1 ELSE 0 END AS steps,
        CASE WHEN threes > 0 THEN threes / lag(twos) OVER text
            WHEN twos > 0 THEN twos / lag(ones) OVER text
            ELSE (ones + 1) / (total + 1) END AS share
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(share) AS n_words,
    count(*) FILTER (steps > 0) AS n_backed_off, count(*) FILTER (ones = 0) AS n_unseen,
    coalesce(sum(log10(share * pow(0.4, steps))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
