"""Block and allow rules for pages that hold for all addresses of a page.

Redirects, canonical links and the usual doubles of a host (``www.`` and ``m.``) connect the
addresses of one page.  A rule decides the addresses it fits; in the connected component of
such an address the others follow, and an explicit allow goes before a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components

#: Query parameters that name the visit and not the page.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*"
CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""")
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for null and where there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (verdict, rule) pairs that fits, as a struct, or null.  A rule is a
    host with a path; it fits the host, its subdomains and all paths that start so."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))) \
            .otherwise(out)
    return out


def page_address(url: Column) -> Column:
    """An address without scheme, fragment and tracking parameters; null if it has no host."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.trim(F.regexp_replace(query, r"(?:^|&)" + TRACKING, ""), F.lit("&"))
    host = url_host(url)
    return F.when(host != "", F.concat(
        host, url_path(url), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Pairs of addresses (u, v) of one page: canonical links and redirects that its HTML
    declares, and the host without ``www.`` or ``m.``."""
    url, html = F.col(url_column), F.coalesce(F.col(html_column), F.lit(""))
    address = page_address(url)

    def target(pattern: str) -> Column:
        link = F.regexp_extract(html, pattern, 1)
        return page_address(F.when(link.startswith("//"), F.concat(F.lit("http:"), link))
                            .when(link.startswith("/"), F.concat(F.lit("http://"), url_host(url), link))
                            .otherwise(link))

    plain = F.regexp_replace(address, r"^(?:www|m)\.", "")
    return (pages.select(address.alias("u"), F.explode(F.array(
        target(CANONICAL), target(REFRESH), plain)).alias("v")).where("u != v").distinct())


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame | None = None,
                id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html") -> DataFrame:
    """One row for each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the one that
    fits, or null) and ``verdict``.

    Where no rule fits, a page is allowed if a rule allows one of its other addresses, else
    blocked if a rule blocks one, else allowed.  ``links`` may give more pairs of addresses
    (u, v), as ``page_address`` writes them.  Pages without a host are allowed.  Other columns
    are ignored.
    """
    url = F.col(url_column)
    edges = page_links(pages, url_column, html_column)
    edges = edges if links is None else edges.union(links.select("u", "v"))
    roots = connected_components(edges)
    judged = (pages.select(F.col(id_column).alias("page_id"), url_host(url).alias("host"),
                           url_path(url).alias("path"), page_address(url).alias("vertex"))
              .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
              .join(roots, "vertex", "left").withColumn("root", F.coalesce("root", "vertex")))
    groups = judged.where("fit is not null").groupBy("root").agg(
        F.min("fit.verdict").alias("inherited"))  # "allow" sorts before "block"
    return judged.join(groups, "root", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "inherited", F.lit("allow")).alias("verdict"))
