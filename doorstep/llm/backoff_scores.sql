WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
),
words AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM texts
),
trigrams AS (
    SELECT doc_id, place, lag(c, 2) OVER along AS a, lag(c) OVER along AS b, c
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
-- How often the other documents have the n-grams that end at each word.
counted AS (
    SELECT
        doc_id,
        place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY doc_id, c) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY doc_id, b, c) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY doc_id, a, b, c) AS n3
    FROM trigrams
),
scored AS (
    SELECT
        doc_id,
        n1,
        least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS given_up,
        CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER along
            WHEN n2 > 0 THEN n2 / lag(n1) OVER along
            ELSE greatest(n1, 1) / n0
        END AS frequency
    FROM counted
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(n1) AS n_words,
    count(*) FILTER (given_up > 0) AS n_backed_off,
    count(*) FILTER (n1 = 0) AS n_unknown,
    coalesce(sum(log10(frequency * pow(0.4, given_up))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM (SELECT doc_id FROM texts)
LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
