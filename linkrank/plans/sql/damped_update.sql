WITH edges AS (
    SELECT src, dst FROM link_edges
    WHERE length(src) > 0 AND length(dst) > 0
),
verts AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
),
stored AS (
    SELECT page, max(rank) AS rank FROM page_ranks
    WHERE snapshot = '2026-03-run' GROUP BY page
),
state AS (
    SELECT v.id, coalesce(s.rank, 1.0)::DOUBLE AS rank
    FROM verts v LEFT JOIN stored s ON v.id = s.page
),
degree AS (
    SELECT src, count(*) AS out_degree FROM edges GROUP BY src
),
contribs AS (
    SELECT e.src, e.dst, s.rank / d.out_degree AS contrib
    FROM edges e JOIN degree d ON e.src = d.src JOIN state s ON s.id = e.src
),
sums AS (SELECT dst, sum(contrib) AS sum_contrib FROM contribs GROUP BY dst),
mass AS (SELECT (SELECT count(*) FROM verts)::DOUBLE AS n,
                (SELECT count(*) FROM verts) - coalesce((SELECT sum(contrib) FROM contribs), 0.0) AS d)
SELECT v.id, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * (coalesce(s.sum_contrib, 0.0) + mass.d / mass.n) AS rank
FROM verts v LEFT JOIN sums s ON v.id = s.dst CROSS JOIN mass
