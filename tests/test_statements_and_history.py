"""Dump lines as full statements, and ranks week by week."""

import datetime

import pytest
from linkrank.plans import jobs

# all lines here, the broken ones too, are made up for these tests
READ = {
    "<http://a/s> <http://a/p> <http://a/o> .": ("http://a/s", "http://a/p", "http://a/o", "iri", None, None, None),
    "<a:s>\t<a:p><a:%C3%A9>. # said twice\r\n": ("a:s", "a:p", "a:%C3%A9", "iri", None, None, None),
    '_:b1 <a:p> "" _:g.1 .': ("_:b1", "a:p", "", "literal", None, None, "_:g.1"),
    '<a:s> <a:p> "é \\"x\\" \\u00e9\\U0001F600\\n\\\\n"@de-AT <a:g> .': ("a:s", "a:p", 'é "x" é😀\n\\n', "literal", "de-AT", None, "a:g"),
    '<a:s> <a:p> "5"^^<a:int>.': ("a:s", "a:p", "5", "literal", None, "a:int", None),
    "<a:\\u00e9> <a:p> _:o.": ("a:é", "a:p", "_:o", "blank", None, None, None),
    '<a:s> <a:p> "' + "\\tx" * 20_000 + '" .': ("a:s", "a:p", "\tx" * 20_000, "literal", None, None, None),
}
EMPTY = ["", " \t", "# <a:s> <a:p> <a:o> .", "\r\n"]
BAD = [
    "<a:s> <a:p> .", "<a:s> <a:p> <a:o>", "<> <a:p> <a:o> .", "<s> <a:p> <a:o> .", '"s" <a:p> <a:o> .', "<a:s> _:p <a:o> .", "<a:s> <a:p> <a:o>@en .",
    '<a:s> <a:p> "\\ud83d" .', '<a:s> <a:p> "\\U00110000" .', '<a:s> <a:p> "\\x" .', "<a:s> <a:p> <a: o> .", "<a:s> <a:p> <a:o> . <a:x>",
    "<a:s> <a:p>\n<a:o> .", '<a:s> <a:p> "a\nb" .',
]


def test_history_ranks_the_dump_as_it_stood(spark, scratch):
    def line(i, no, pair, day, hour=12):
        when = datetime.datetime(2026, 3, day, hour, tzinfo=datetime.timezone.utc)
        return i, "f", no, f"<{pair[0]}> <p> <{pair[1]}> ." if pair else "bad", when

    # the second line is delivered anew with another target, the third without any; the 2nd and the 16th are Mondays
    rows = [line(1, 1, "ab", 2, 0), line(2, 2, "bc", 8, 23), line(3, 3, "ca", 3), line(4, 2, "ba", 16, 0), line(5, 3, None, 17), line(6, 4, "dd", 18), line(7, 4, "da", 19)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string, loaded_at timestamp")
    for _ in range(2):
        found = jobs.backfill_rank_history(lines, f"{scratch}/history")
    found = {(str(r["week"]), r["id"]): r["rank"] for r in found.collect()}
    want = {}
    for week, end in (("2026-03-02", "2026-03-09"), ("2026-03-16", "2026-03-23")):
        then = lines.where(f"loaded_at < timestamp'{end} 00:00:00Z'")
        want |= {(week, r["id"]): r["rank"] for r in jobs.rank_edges(jobs.dump_edges(then)).collect()}
    assert found == pytest.approx(want, rel=1e-9) and len(found) == 6
