"""URL filter: fixed host and path rules, and a tree of path templates per host.

Under each host, path segments are generalised level by level: a segment with few labelled
pages, or whose share of good pages does not differ from that of its siblings, becomes the
wildcard ``*`` and its branch is merged with theirs. A template is rejected if its smoothed
share of good pages is too low.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir, stored


def host_of(url: str) -> Column:
    """Host in lower case: after the first ``://`` up to a slash, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """Path: behind the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct of ``verdict`` and ``rule``, else null.

    A rule is (verdict, host/path). It fits its host and all subdomains if the path starts
    with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def path_templates(
    pages: DataFrame, min_labelled: int = 20, difference: float = 6.63
) -> DataFrame:
    """Template of every host and path: ``host``, ``path``, ``template``, ``good``, ``labelled``.

    ``pages`` has ``host``, ``path`` and ``good`` (true, false or null if not labelled). A
    segment stays literal if at least ``min_labelled`` pages below it have labels and their
    share of good ones differs from that of its siblings by a chi-square of ``difference``.
    Levels are split one after another for as long as any branch has labelled pages enough to be
    told apart; all segments behind that are one wildcard ``**``. ``good`` and ``labelled``
    count the labelled pages of the whole template.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    paths = (
        pages.groupBy("host", "path")
        .agg(F.count_if("good").alias("good"), F.count("good").alias("labelled"))
        .withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/", -1))
        .withColumn("template", F.lit(""))
        .checkpoint()
    )
    level = 0
    while True:
        segment = F.get("segments", F.lit(level))
        deeper = paths.where(segment.isNotNull()).groupBy("host", "template")
        if deeper.agg(F.sum("labelled").alias("labelled")).where(F.col("labelled") > min_labelled).isEmpty():
            break
        branches = paths.where(segment.isNotNull()).groupBy("host", "template", segment.alias("segment"))
        branches = branches.agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
        branches = branches.where(F.col("labelled") >= min_labelled)
        parents = paths.where(segment.isNotNull()).groupBy("host", "template")
        parents = parents.agg(F.sum("good").alias("all_good"), F.sum("labelled").alias("all_labelled"))
        a, n, all_a, all_n = (F.col(c).cast("double") for c in ("good", "labelled", "all_good", "all_labelled"))
        apart = all_n * F.pow(a * (all_n - n) - (all_a - a) * n, F.lit(2.0))
        chance = n * (all_n - n) * all_a * (all_n - all_a)
        literal = stored(
            branches.join(parents, ["host", "template"])
            .where((chance > 0) & (apart >= difference * chance))
            .select("host", "template", F.col("segment").alias("literal")),
            "segments",
        )
        same = ["host", "template"]
        joined = paths.withColumn("literal", segment).join(
            literal.withColumn("kept", F.lit(True)), [*same, "literal"], "left"
        )
        name = F.when(F.col("kept"), F.col("literal")).otherwise("*")
        grown = F.when(F.col("literal").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name))
        paths = joined.withColumn("template", grown).drop("literal", "kept").checkpoint()
        level += 1
    tail = F.concat("template", F.lit("/**"))
    paths = paths.withColumn("template", F.when(F.size("segments") > level, tail).otherwise(F.col("template")))
    totals = paths.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    # stored, so that Spark knows its size and can split the paths of a large host over tasks
    return paths.select("host", "path", "template").join(stored(totals, "templates"), ["host", "template"])


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    id: str = "page_id",
    url: str = "url",
    label_id: str = "doc_id",
    label: str = "quality",
    least_purity: float = 0.5,
    prior_pages: float = 10.0,
) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every page: that of a rule, else of its template.

    A template's purity is its share of pages with label 1, smoothed by ``prior_pages`` pages
    with the share of all labelled pages; below ``least_purity`` it is blocked. Without any
    labels nothing but the rules blocks. Returns ``id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``template`` and ``purity``. A null url, or one without ``://``, has empty
    host and path, which are judged like any other. Repeated pages each get a row; of
    repeated labels of one id the smallest counts.
    """
    known = labels.where(F.col(label_id).isNotNull()).groupBy(F.col(label_id).alias("_id"))
    known = known.agg((F.min(label) == 1).alias("good"))
    parts = pages.select(F.col(id).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    labelled = parts.join(known, F.col("id") == F.col("_id"), "left")
    templates = path_templates(labelled)
    share = labelled.agg(F.coalesce(F.avg(F.col("good").cast("int")), F.lit(1.0))).first()[0]
    purity = (F.col("good") + prior_pages * share) / (F.col("labelled") + prior_pages)
    found = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return (
        parts.join(templates.withColumn("purity", purity), ["host", "path"], "left")
        .withColumn("_rule", found)
        .select(
            F.col("id").alias(id),
            "host",
            "path",
            F.col("_rule.rule").alias("rule"),
            F.coalesce("_rule.verdict", own).alias("verdict"),
            "template",
            "purity",
        )
    )
