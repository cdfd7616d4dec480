WITH r AS (SELECT unnest(regexp_extract_all(data.text, '[\x{4E00}-\x{9FFF}]+')) AS run FROM post_envelopes WHERE data.text IS NOT NULL),
p AS (SELECT row_number() OVER () AS id, run FROM r),
q AS (SELECT id, run, unnest(range(1, length(run) + 1)) AS i FROM p),
o AS (SELECT id, i, k, substr(run, i, k) AS s,
        CASE WHEN i > 1 THEN substr(run, i - 1, 1) ELSE 'edge ' || id END AS b,
        CASE WHEN i + k <= length(run) THEN substr(run, i + k, 1) ELSE 'edge ' || id END AS a
      FROM q, (SELECT unnest([1, 2, 3, 4]) AS k) WHERE i + k - 1 <= length(run)),
c AS (SELECT s, k, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY k) AS share FROM o GROUP BY s, k),
m AS (SELECT w.s, min(log2(w.share / (u.share * v.share))) AS cohesion
      FROM c w, (SELECT unnest([1, 2, 3]) AS cut), c u, c v
      WHERE w.k > cut AND w.n >= 5 AND u.s = substr(w.s, 1, cut) AND v.s = substr(w.s, cut + 1) GROUP BY w.s),
e AS (SELECT s, least((SELECT 1e0 * entropy(b)), (SELECT 1e0 * entropy(a))) AS freedom FROM o GROUP BY s)
SELECT s AS word, n, cohesion, freedom FROM m JOIN e USING (s) JOIN c USING (s) WHERE cohesion > 3.3 AND freedom > 1.1
