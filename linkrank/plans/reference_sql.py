"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each text computes what the query of the same name returns, over views named
after the tables.  Those of ranking queries share their rounds and are put
together here; the others are the files ``sql/<query>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

EDGE_TABLE = "SELECT src, dst FROM link_edges WHERE length(src) > 0 AND length(dst) > 0"
LATEST = """
    SELECT * FROM link_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC, line_id DESC) = 1"""
SCRUBBED = f"""
    SELECT file_name, translate(string_split(value, ' ')[1], '<>', '') AS src, translate(string_split(value, ' ')[3], '<>', '') AS dst
    FROM ({LATEST}) WHERE length(src) > 0 AND length(dst) > 0"""
STRIPPED = f"""
    SELECT trim(string_split(value, ' ')[1], '<>') AS src, trim(string_split(value, ' ')[3], '<>') AS dst
    FROM ({LATEST}) WHERE len(string_split(value, ' ')) >= 3"""
BY_LANGUAGE = f"SELECT lang, src, dst FROM ({SCRUBBED}) JOIN dump_manifest USING (file_name)"

BOARD = "(row_number() OVER (ORDER BY rank DESC, id))::INTEGER AS position"
TOP_TEN = f"SELECT {BOARD}, id, rank FROM ranks ORDER BY position LIMIT 10"


def ranking_sql(edges: str, result: str = "SELECT id, rank FROM ranks", dedup: bool = False, lagged: bool = False, rounds: int = 10) -> str:
    """``result`` over ``ranks (lang, id, rank)``: the pages of ``edges`` after some rounds.

    ``edges`` may have a ``lang``, for graphs that are ranked separately.
    """
    lang = "lang" if edges == BY_LANGUAGE else "'' AS lang"
    steps = [f"""
        edges AS (SELECT {lang}, src, dst FROM ({edges})),
        pairs AS (SELECT lang, src, dst, {1 if dedup else 'count(*)'} AS copies FROM edges GROUP BY ALL),
        degree AS (SELECT lang, src, sum(copies) AS copies FROM pairs GROUP BY ALL),
        pages AS (SELECT lang, src AS id FROM edges UNION SELECT lang, dst FROM edges),
        r0 AS (SELECT *, 1.0::DOUBLE AS rank FROM pages)"""]
    for t in range(rounds):
        spread = f"SELECT lang, count(*) - sum(rank) AS mass FROM r{t} GROUP BY lang" if lagged else f"""
            SELECT lang, sum(rank) AS mass FROM r{t} WHERE (lang, id) NOT IN (SELECT (lang, src) FROM degree) GROUP BY lang"""
        steps.append(f"""
        s{t} AS MATERIALIZED (
            SELECT p.lang, p.dst AS id, sum(r.rank * p.copies / d.copies) AS received
            FROM pairs p JOIN degree d USING (lang, src) JOIN r{t} r ON r.lang = p.lang AND r.id = p.src GROUP BY ALL),
        r{t + 1} AS MATERIALIZED (
            SELECT lang, id, 0.15::DOUBLE + 0.85::DOUBLE * (coalesce(received, 0) + coalesce(mass, 0) / n) AS rank
            FROM pages JOIN (SELECT lang, count(*) AS n FROM pages GROUP BY lang) USING (lang)
            LEFT JOIN s{t} USING (lang, id) LEFT JOIN ({spread}) USING (lang))""")
    return f"WITH {','.join(steps)}, ranks AS (SELECT * FROM r{rounds}) {result}"


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    whole_dump = ranking_sql(SCRUBBED)
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))} | {
        "link_rank_conserve": ranking_sql(EDGE_TABLE),
        "link_rank_conserve_dedup": ranking_sql(EDGE_TABLE, dedup=True),
        "link_rank_lagged": ranking_sql(EDGE_TABLE, dedup=True, lagged=True),
        "link_rank_lagged_multigraph": ranking_sql(EDGE_TABLE, lagged=True),
        "rank_edge_table": ranking_sql(EDGE_TABLE, TOP_TEN),
        "rank_link_dump": ranking_sql(SCRUBBED, TOP_TEN),
        "rank_link_dump_full": whole_dump,
        "resume_ranking_after_stop": whole_dump,
        "stream_rerank_on_arrival": whole_dump,
        "graph_center": ranking_sql(SCRUBBED, "SELECT id, rank FROM ranks ORDER BY rank DESC, id LIMIT 1"),
        "rank_link_dump_lagged_full": ranking_sql(STRIPPED, "SELECT id AS page, rank FROM ranks", dedup=True, lagged=True),
        "rank_link_dump_strip": ranking_sql(
            STRIPPED, f"SELECT {BOARD}, id AS page, rank FROM ranks ORDER BY position LIMIT 10", dedup=True, lagged=True
        ),
        "link_rank_by_language": ranking_sql(BY_LANGUAGE, "SELECT lang, id, rank FROM ranks"),
        "top_k_by_language": ranking_sql(BY_LANGUAGE, """
            SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY rank DESC, id))::INTEGER AS position, id, rank
            FROM ranks QUALIFY position <= 10"""),
    }
