WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term
), langs AS (
    SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
), groups AS (
    SELECT lang, source, coalesce(any_value(t.total), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs)
    LEFT JOIN (SELECT lang, source, sum(n) AS total FROM counts GROUP BY lang, source) AS t USING (lang, source)
    GROUP BY lang, source
), shares AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (g.total + 2 * v)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (k.n + 2) // (l.total + 2 * v)::HUGEINT AS q
    FROM groups AS g JOIN kept AS k USING (lang) JOIN langs AS l USING (lang) LEFT JOIN counts AS c USING (lang, source, term)
), items AS (
    SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(any_value(f), 0) AS value
    FROM groups AS g JOIN groups AS o ON g.lang = o.lang AND g.source <> o.source
    LEFT JOIN (SELECT a.lang, a.source, b.source AS other, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS f
               FROM shares AS a JOIN shares AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL) AS s
      ON s.lang = g.lang AND s.source = g.source AND s.other = o.source
    GROUP BY g.lang, g.source, o.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items)
WHERE part = 'pair' OR rank <= 10
