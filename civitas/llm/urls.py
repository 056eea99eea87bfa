"""Allowing or blocking urls by rules and, where none fits, by templates of their paths.

Per host, paths form a tree of segments.  Segments that vary (they hold digits,
or few of the urls under the same parent) become wildcards, which turns paths
into templates.  Urls that a rule decides are the labels: a template's
share of allowed ones is smoothed towards that of the same template on all hosts
and then of all urls.  Sibling branches whose shares differ by no more than
chance are merged and judged by their common counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.store import stored
from civitas.sources.tables import table_path

# Verdict, host (with its subdomains) and start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Templates name so many segments, and more only where labels under them differ; all that follow share a wildcard.
DEPTH = 4
# A parent names at most so many branches: those that hold at least one in so many of its urls.
MOST_BRANCHES = 50
# Fewer urls don't tell a section of a site from a segment that varies.
LEAST_URLS = 5
# Tasks among which the branches of one parent are dealt.
SHARES = 32
# Weight, in urls, of the wider template's share.
SMOOTHING = 5.0
# Branches closer than so many standard errors are merged.
SIMILAR = 1.96
WILDCARD = "*"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Both are empty for a NULL url and for one without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([\s\S]*)$", 1)
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits as ``struct(rule, verdict)``, or NULL."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def path_shape(path: Column) -> Column:
    """A path's segments, with those that hold digits as wildcards."""
    segments = F.array_remove(F.split(path, "/"), "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(s))


def share_of(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SHARES)).cast("int")


def for_each_share(df: DataFrame) -> DataFrame:
    return df.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))


def frequent_branches(branches: DataFrame, by: list[str]) -> DataFrame:
    """``(by, segment)`` from ``branches(by, segment, urls)``: the segments that hold a fair part of their parent's urls."""
    parents = for_each_share(branches.groupBy(*by).agg(F.sum("urls").alias("all_urls")))
    dealt = branches.withColumn("share", share_of("segment")).join(parents, [*by, "share"])
    return dealt.where((F.col("urls") >= LEAST_URLS) & (F.col("urls") * MOST_BRANCHES >= F.col("all_urls"))).select(*by, "segment")


def name_segment(shapes: DataFrame, level: int) -> DataFrame:
    """Lengthen each row's ``template`` by its segment at ``level``.

    A segment keeps its name if it is frequent under the same template on all
    hosts together, or on its own host.  Each parent's names are sent to
    ``SHARES`` tasks, among which the branches of a host are dealt, so a very
    large host is no one task's work.
    """
    shapes = shapes.withColumn("segment", F.get("shape", F.lit(level)))
    branches = stored(shapes.groupBy("host", "template", "segment").agg(F.sum("urls").alias("urls")), "url-branches")
    common = stored(frequent_branches(branches.groupBy("template", "segment").agg(F.sum("urls").alias("urls")), ["template"]), "url-branches")
    own = frequent_branches(branches, ["host", "template"]).join(common, ["template", "segment"], "left_anti")
    shapes = shapes.withColumn("share", share_of("host", "shape"))
    for names, by, column in ((common, ["template"], "common"), (own, ["host", "template"], "own")):
        shapes = shapes.join(for_each_share(names.groupBy(*by).agg(F.collect_list("segment").alias(column))), [*by, "share"], "left")
    named = F.coalesce(F.array_contains("common", F.col("segment")), F.lit(False)) | F.coalesce(F.array_contains("own", F.col("segment")), F.lit(False))
    longer = {"parent": F.col("template"), "template": F.concat("template", F.lit("/"), F.when(named, F.col("segment")).otherwise(WILDCARD))}
    return shapes.withColumns(longer).drop("segment", "common", "own", "share")


def mark_mixed(shapes: DataFrame) -> DataFrame:
    """Add ``mixed``: whether on any host some labelled urls of the template can differ from all of them by more than chance."""
    labels = shapes.groupBy("host", "template").agg(F.sum("allowed").alias("allowed"), (F.sum("n") - F.sum("allowed")).alias("blocked"))
    mixed = labels.where((F.least("allowed", "blocked") > 0) & (F.greatest("allowed", "blocked") > SIMILAR**2))
    mixed = for_each_share(mixed.select("template", F.lit(True).alias("mixed")).distinct())
    shapes = shapes.withColumn("share", share_of("host", "shape")).join(mixed, ["template", "share"], "left").drop("share")
    return shapes.withColumn("mixed", F.coalesce("mixed", F.lit(False)))


def path_templates(shapes: DataFrame) -> DataFrame:
    """Add ``parent`` and ``template`` to ``shapes(host, shape, urls, n, allowed)``, one tree level after the other.

    Below ``DEPTH`` only templates with mixed labels go on, on all hosts alike,
    so that hosts without labels find the same templates elsewhere.
    """
    going = shapes.withColumns({"parent": F.lit(""), "template": F.lit("")})
    ended, going, level = going.where(F.size("shape") == 0), going.where(F.size("shape") > 0), 0
    while not going.isEmpty():
        named = stored(name_segment(going, level), "url-templates")
        level += 1
        ended, going = ended.unionByName(named.where(F.size("shape") == level)), named.where(F.size("shape") > level)
        if level >= DEPTH:
            marked = stored(mark_mixed(going), "url-templates")
            rest = marked.where("NOT mixed").withColumn("template", F.concat("template", F.lit("/**")))
            ended, going = ended.unionByName(rest.drop("mixed")), marked.where("mixed").drop("mixed")
    return ended


def smoothed(allowed: Column, n: Column, prior: Column) -> Column:
    return (allowed + SMOOTHING * prior) / (n + SMOOTHING)


def template_purity(counts: DataFrame) -> DataFrame:
    """``(host, template, purity)`` from ``counts(host, parent, template, n, allowed)`` of labelled urls."""
    everywhere = counts.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("allowed").alias("all_allowed"))
    whole = counts.agg(smoothed(F.coalesce(F.sum("allowed"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0)), F.lit(0.5)).alias("whole"))
    priors = everywhere.crossJoin(F.broadcast(whole)).select("template", smoothed(F.col("all_allowed"), F.col("all_n"), F.col("whole")).alias("prior"))
    siblings = counts.groupBy("host", "parent").agg(F.sum("n").alias("pool_n"), F.sum("allowed").alias("pool_allowed"))
    tree = counts.join(siblings, ["host", "parent"]).join(priors, "template")
    share = F.coalesce(F.col("pool_allowed") / F.nullif("pool_n", F.lit(0)), F.lit(0.5))
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-4)) * F.col("n"))
    tree = tree.withColumn("similar", F.abs(F.col("allowed") - share * F.col("n")) <= SIMILAR * error)
    merged = tree.where("similar").groupBy("host", "parent").agg(F.sum("n").alias("merged_n"), F.sum("allowed").alias("merged_allowed"))
    tree = tree.join(merged, ["host", "parent"], "left")
    n, allowed = (F.when(F.col("similar"), F.col(f"merged_{c}")).otherwise(F.col(c)) for c in ("n", "allowed"))
    return tree.select("host", "template", smoothed(allowed, n, F.col("prior")).alias("purity"))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, least: float = 0.5) -> DataFrame:
    """Judge every row of ``urls(page_id, url)``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits),
    ``verdict`` (``allow`` or ``block``), ``template`` and ``purity``.  Urls
    without a host share the empty template; without any rule that fits, every
    purity is one half, which allows.
    """
    host, path = host_and_path("url")
    parsed = urls.select("page_id", host.alias("host"), path.alias("path")).withColumn("shape", path_shape(F.col("path")))
    ruled = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = F.col("fit").isNotNull().cast("long")
    allowed = F.coalesce((F.col("fit.verdict") == "allow").cast("long"), F.lit(0))
    sums = F.count("*").alias("urls"), F.sum(labelled).alias("n"), F.sum(allowed).alias("allowed")
    tree = path_templates(stored(ruled.groupBy("host", "shape").agg(*sums), "url-shapes"))
    counts = tree.groupBy("host", "parent", "template").agg(F.sum("n").alias("n"), F.sum("allowed").alias("allowed"))
    purity = tree.select("host", "shape", "template").join(template_purity(counts), ["host", "template"])
    judged = ruled.join(purity, ["host", "shape"])
    own = F.when(F.col("purity") >= least, F.lit("allow")).otherwise(F.lit("block"))
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", own).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the urls of all pages."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))
