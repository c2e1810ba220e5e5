-- Each language's 2,000 firmest phrases, from a plain count of every run of up to five words.
WITH stretches AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )), '[^\x20\x09]+') AS words
    FROM documents
),
totals AS (SELECT lang, sum(len(words)) AS n FROM stretches GROUP BY lang),
placed AS (
    SELECT stretch, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT row_number() OVER () AS stretch, * FROM stretches)
),
runs AS (
    SELECT
        lang,
        word AS one,
        one || ' ' || lead(word, 1) OVER onwards AS two,
        two || ' ' || lead(word, 2) OVER onwards AS three,
        three || ' ' || lead(word, 3) OVER onwards AS four,
        four || ' ' || lead(word, 4) OVER onwards AS five
    FROM placed
    WINDOW onwards AS (PARTITION BY stretch ORDER BY place)
),
frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([one, two, three, four, five]) AS phrase FROM runs)
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
    HAVING count(*) >= 100
),
cuts AS MATERIALIZED (
    SELECT
        lang, phrase, f AS a, cut,
        array_to_string(words[: cut], ' ') AS head,
        array_to_string(words[cut + 1 :], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) AS whole
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = whole.lang AND longer.f = whole.f AND longer.phrase <> whole.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || whole.phrase || ' ')
    )
),
weakest AS (
    SELECT
        cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r, n,
        1000::HUGEINT * a * n // (heads.f::HUGEINT * rests.f) AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
    phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM weakest
QUALIFY rank <= 2000
