"""Credentials in documents, judged by who else has them.

Patterns find candidates; their hashes are counted over the whole corpus by distinct
repositories and owners.  A value that many owners have is a copied example; one that few
have looks live.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored

ASSIGNED = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, group that holds the secret, least length of that group.
BASE_KINDS = (("assign", ASSIGNED, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16),
              ("hex", "[0-9a-f]{32,}", 0, 32))
#: Unnamed values of letters in both cases and digits; reported only where few owners have them.
OPAQUE = ("opaque", "[A-Za-z0-9_-]{24,}", 0, 24)
MIXED = "(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
MAX_OWNERS = 2


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches, leftmost first and not overlapping, as structs with places in code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    placed = F.aggregate(
        F.arrays_zip(whole.alias("m"), F.slice(between, 1, F.size(whole)).alias("b")),
        F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,m:string>>")
                 .alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["b"]) + F.length(x["m"])).alias("at"),
            F.concat(F.coalesce(acc["found"], F.array().cast("array<struct<start:int,m:string>>")),
                     F.array(F.struct((acc["at"] + F.length(x["b"])).alias("start"),
                                      x["m"].alias("m")))).alias("found")))["found"]
    spans = F.transform(placed, lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
        (x["start"] + F.length(x["m"])).alias("end"),
        (F.regexp_extract(x["m"], pattern, group) if group else x["m"]).alias("value")))
    spans = F.filter(spans, lambda x: F.length(x["value"]) >= least)
    if kind == "opaque":
        spans = F.filter(spans, lambda x: x["value"].rlike(MIXED))
    spans = F.transform(spans, lambda x: x.dropFields("value").withField(
        "secret", F.xxhash64(x["value"])))
    return F.when(text.rlike(pattern), spans)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ",")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 repository_column: str = "source", owner_column: str = "source",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row for each row of ``docs`` with the credentials in its whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of ``BASE_KINDS``; ``base`` lists
    them and ``spans`` all, as ``kind:start:end`` in code points.  Unnamed opaque values join
    ``spans`` where at most ``max_owners`` distinct owners have them and no other span overlaps.
    ``n_live`` counts the spans whose value has so few owners, ``n_copied`` the others;
    ``n_repositories`` is the widest spread of one value.  A missing repository or owner counts
    as one more; null texts are empty.  Rows that repeat are reported each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,secret:bigint>>")
    kinds = [F.coalesce(_spans(F.col("text"), i, *kind), empty).alias(kind[0])
             for i, kind in enumerate((*BASE_KINDS, OPAQUE))]
    found = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"),
                        F.coalesce(F.col(repository_column), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner_column), F.lit("")).alias("owner")) \
        .select("doc_id", "repository", "owner", *kinds)
    base = F.concat("assign", "access", "hex")
    apart = F.filter("opaque", lambda x: ~F.exists(
        base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    found = stored(found.withColumn("opaque", apart)
                   .withColumn("row", F.monotonically_increasing_id()), "secret-spans")

    each = found.select("row", "repository", "owner",
                        F.explode(F.concat(base, "opaque")).alias("span"))
    spread = (each.select(F.col("span.secret").alias("secret"), "repository", "owner").distinct()
              .groupBy("secret").agg(F.count_distinct("owner").alias("owners"),
                                     F.count_distinct("repository").alias("repositories")))
    live = F.col("owners") <= max_owners
    judged = (each.withColumn("secret", F.col("span.secret")).join(spread, "secret")
              .where(live | (F.col("span.kind") != "opaque"))
              .groupBy("row").agg(F.collect_list("span").alias("spans"),
                                  F.count_if(live).alias("n_live"),
                                  F.count_if(~live).alias("n_copied"),
                                  F.max("repositories").alias("n_repositories")))
    count = [F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied", "n_repositories")]
    return found.join(judged, "row", "left").select(
        "doc_id", *count, _listed(base).alias("base"),
        _listed(F.coalesce("spans", empty)).alias("spans"), *zero)
