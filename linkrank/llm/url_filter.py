"""Allows or blocks pages by URL rules that also reach their redirects and copies.

A rule names a host and the start of a path; it fits the host, its subdomains
and every path that begins so, and the longest fitting rule decides.  A page
that no rule fits takes the decision of its aliases: URLs are linked to where
they redirect and to the address they call canonical, and each connected
component shares its fate.  Spellings of one address meet in its shortened form,
which only links them: rules judge addresses as they were written.  One explicit allow in a component outweighs any
number of blocks; a component without a rule is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.exact_dedup import LOWER, UPPER
from linkrank.operators.components import connected_components
from linkrank.session import saved

ALLOW, BLOCK = "allow", "block"
#: Rules up to which they are sent to every task (some 100 bytes each).
BROADCAST_RULES = 500_000
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_\w+|ref|fbclid|gclid)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER), F.coalesce(path, F.lit(""))


def plain_url(url: Column) -> Column:
    """The address that a site redirects spellings of ``url`` to by convention.

    https, without ``www.``, fragment, tracking parameters, ``index.html`` and
    closing slash.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(?<![^&]){TRACKING}=[^&]*(?:&|$)", "")
    query = F.regexp_replace(query, "&$", "")
    path = F.regexp_replace(path, r"/(?:index\.html?)?$", "")
    return F.concat(F.lit("https://"), F.regexp_replace(host, r"^www\.", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def full_url(to: Column, page: Column) -> Column:
    """The address that the link ``to`` on ``page`` leads to; null if it is none of a page."""
    scheme = F.regexp_extract(page, r"^[^:/?#]+:", 0)
    site = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*", 0)
    path = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path, "^.*/", 0), F.lit("")), F.lit("/")))
    full = (
        F.when(to == "", None)
        .when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(to.contains("://"), to))
        .when(to.startswith("//"), F.concat(scheme, to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.startswith("?"), F.concat(site, path, to))
        .when(to.startswith("#"), page)
        .otherwise(F.concat(folder, to))
    )
    return F.when(full.rlike(r"^[^?#]*/\.\.?(?:[/?#]|$)"), _without_dots(full)).otherwise(full)


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken."""
    parts = r"^([^:/?#]+://[^/?#]*)/?([^?#]*)(.*)$"
    steps = F.split(F.regexp_replace(F.regexp_extract(url, parts, 2), r"(^|/)(\.\.?)$", "$1$2/"), "/")

    def take(taken: Column, step: Column) -> Column:
        up = F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(0)))
        return F.when(step == ".", taken).when(step == "..", up).otherwise(F.concat(taken, F.array(step)))

    path = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), take), "/")
    return F.concat(F.regexp_extract(url, parts, 1), F.lit("/"), path, F.regexp_extract(url, parts, 3))


def declared_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)`` from each page's URL to its canonical and refresh address, and to itself.

    The former two are read from the page's ``html``: ``<link rel="canonical">``
    and ``<meta http-equiv="refresh">``.  Relative ones start from the page's URL.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    named = pages.select("url", F.explode(F.array(canonical, refresh, F.lit("#"))).alias("to")).where("to != ''")
    return named.select(F.col("url").alias("src"), full_url(F.col("to"), F.col("url")).alias("dst"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for each distinct ``url`` that a rule fits: the longest one.

    ``rules`` has ``host, path, verdict``; of two equal rules the allowing one holds.
    """
    host, path = host_and_path(F.col("url"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    offered = urls.select("url", host.alias("host"), path.alias("path")).where("host != ''").select("url", "path", F.explode(suffixes).alias("rule_host"))
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").distinct()
    known = F.broadcast(known) if rules.count() <= BROADCAST_RULES else known
    name = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(name).alias("length"), (F.col("verdict") == ALLOW).alias("allows"), name.alias("rule"), "verdict"))
    fits = offered.join(known, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, url, rule, verdict)`` for every row of ``pages``.

    ``pages`` has ``page_id, url, html``; ``redirects``, with ``src, dst``, adds
    URLs observed to redirect.  ``rule`` is null where no rule fits the URL
    itself.  A URL that is null or has no ``://`` has no aliases and is allowed.
    Repeated rows are judged alike, extra columns are ignored, and an empty
    table gives no rows.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("src", "dst"))
    links = saved(links.where((F.instr("src", "://") > 0) & (F.instr("dst", "://") > 0)).distinct(), "url-filter")
    urls = saved(links.select(F.explode(F.array("src", "dst")).alias("url")).distinct(), "url-filter")
    spellings = urls.select(F.col("url").alias("src"), plain_url(F.col("url")).alias("dst"))
    direct = saved(fitting_rules(urls, rules), "url-filter")

    groups = connected_components(links.unionByName(spellings)).withColumnRenamed("id", "url")
    shared = (
        groups.join(direct, "url").groupBy("component")
        .agg(F.min("verdict").alias("shared"))  # allow comes before block
    )
    inherited = groups.join(shared, "component").select("url", "shared")
    found = direct.join(inherited, "url", "full").select("url", "rule", F.coalesce("verdict", "shared").alias("verdict"))
    return pages.select("page_id", "url").join(found, "url", "left").select(
        "page_id", "url", "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")
    )
