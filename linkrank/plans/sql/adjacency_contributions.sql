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
pairs AS (SELECT DISTINCT src, dst FROM edges),
fan AS (SELECT src, count(*) AS targets FROM pairs GROUP BY src)
SELECT p.src, p.dst, s.rank / f.targets AS contrib
FROM pairs p JOIN fan f ON p.src = f.src JOIN state s ON s.id = p.src
