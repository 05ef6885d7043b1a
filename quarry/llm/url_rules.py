"""Url verdicts from curated rules and, beyond them, from a tree of path templates per host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.main_text import url_host
from quarry.llm.small_sides import counted_side
from quarry.sources.tables import cut_lineage, table_path

#: A rule is a host with the start of a path; it also holds for all subdomains.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
WILDCARD = "*"
#: Below a branch, a segment is variable if it holds less than this share of the urls.
RARE_SHARE = 0.05
#: A segment is told apart from its siblings if it has so many labelled urls and their shares of blocked ones
#: differ more than chance explains: a squared normal deviate of 6.63 comes up once in a hundred times.
LEAST_LABELLED, SIGNIFICANT = 5, 6.63
#: Share of blocked urls assumed of a template, and the number of urls this counts for.
PRIOR_BLOCKED, PRIOR_URLS = 0.1, 5
#: A template is never rejected below this percentage of blocked urls.
LEAST_LIMIT = 50


def url_path(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; empty where there is no ``://`` or no url."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of its length, ``rule`` and ``verdict``; null if none does."""
    fits = []
    for rule, verdict in rules.items():
        domain, _, start = rule.partition("/")
        inside = (host == domain) | F.endswith(host, F.lit("." + domain))
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & F.startswith(path, F.lit("/" + start)), found))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _smoothed(blocked: Column, labelled: Column) -> Column:
    return (blocked + PRIOR_BLOCKED * PRIOR_URLS) / (labelled + PRIOR_URLS)


def _differs(bad: Column, labelled: Column, all_bad: Column, all_labelled: Column) -> Column:
    """Whether a branch's share of blocked urls differs significantly from that of its siblings together."""
    others, share = all_labelled - labelled, all_bad / all_labelled
    gap = F.try_divide(bad, labelled) - F.try_divide(all_bad - bad, others)
    spread = share * (1 - share) * (F.try_divide(F.lit(1), labelled) + F.try_divide(F.lit(1), others))
    return (labelled >= LEAST_LABELLED) & F.coalesce(F.try_divide(gap * gap, spread) > SIGNIFICANT, F.lit(False))


def _with_templates(urls: DataFrame) -> DataFrame:
    """``urls`` with the ``template`` of each path, grown from the root one segment at a time.

    A branch grows as long as it holds both blocked and allowed urls that go on
    beyond it; what follows a finished branch is one last wildcard. Below each
    branch, numbers and rare segments become a wildcard. A frequent segment stays
    a branch of its own only if its share of blocked urls differs from that of
    its siblings; similar ones merge into the wildcard. Only counts per segment
    are compared, never pairs of branches.
    """
    columns, branch = [*urls.columns, "template"], ["host", "template"]
    counts = [F.count("*").alias("urls"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]
    growing, done, depth = cut_lineage(urls.withColumn("template", F.lit(""))), [], 0
    while True:
        segment = F.get("segments", F.lit(depth))
        growing = growing.withColumn("segment", F.when(segment.rlike(r"\d"), WILDCARD).otherwise(segment))
        branches = cut_lineage(growing.filter("segment IS NOT NULL").groupBy(*branch, "segment").agg(*counts))
        parents = (
            branches.groupBy(*branch)
            .agg(F.sum("urls").alias("all_urls"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
            .filter(F.col("all_bad").between(1, F.col("all_labelled") - 1) & (F.col("all_labelled") >= 2 * LEAST_LABELLED))
        )
        frequent = (F.col("urls") >= RARE_SHARE * F.col("all_urls")) & (F.col("segment") != WILDCARD)
        apart = frequent & _differs(*(F.col(name) for name in ("bad", "labelled", "all_bad", "all_labelled")))
        steps = counted_side(branches.join(parents, branch).select(*branch, "segment", F.when(apart, F.col("segment")).otherwise(WILDCARD).alias("step")))
        placed = cut_lineage(growing.join(steps, [*branch, "segment"], "left"))
        ended = F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/**")))
        done.append(placed.filter("step IS NULL").withColumn("template", ended).select(*columns))
        if steps.isEmpty():
            return reduce(DataFrame.union, done)
        growing = placed.filter("step IS NOT NULL").withColumn("template", F.concat("template", F.lit("/"), "step")).select(*columns)
        depth += 1


def rejection_limit(templates: DataFrame) -> float:
    """The share of blocked urls from which on rejecting a template errs least.

    Each labelled url is judged by the others of its template (``bad`` of
    ``labelled`` are blocked). Of equally good limits the highest is taken.
    Shares are cut to hundredths, so a hundred sums are all that is collected.
    """
    bad, labelled = F.col("bad"), F.col("labelled")
    cases = F.array(
        F.struct(_smoothed(bad - 1, labelled - 1).alias("share"), bad.alias("blocked"), F.lit(0).alias("allowed")),
        F.struct(_smoothed(bad, labelled - 1).alias("share"), F.lit(0).alias("blocked"), (labelled - bad).alias("allowed")),
    )
    judged = templates.filter("labelled > 0").select(F.explode(cases).alias("case")).select(
        F.floor(100 * F.col("case.share")).alias("share"), "case.blocked", "case.allowed"
    )
    sums = {row[0]: row[1:] for row in judged.groupBy("share").agg(F.sum("blocked"), F.sum("allowed")).collect()}

    def errors(limit: int) -> int:
        return sum(allowed if share >= limit else blocked for share, (blocked, allowed) in sums.items())

    return min(range(101, LEAST_LIMIT - 1, -1), key=errors) / 100


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict on every url.

    Returns ``page_id, host, path, rule, verdict, template, blocked_share`` per
    row. The longest fitting rule decides. Its verdicts also label the path
    templates of each host, and a url without a rule is blocked if its template
    is: if the smoothed share of blocked urls among its labelled ones reaches
    the limit that suits the labelled urls best.
    Null urls and those without ``://`` have an empty host and path.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parsed = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    marked = parsed.withColumn("found", found).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.col("found.verdict").alias("ruled"),
        F.when(F.col("found.verdict") == "block", 1).when(F.col("found").isNotNull(), 0).alias("blocked"),
        F.filter(F.split("path", "/", -1), lambda segment: segment != "").alias("segments"),
    )
    placed = _with_templates(marked)
    bad, labelled = F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"), F.count("blocked").alias("labelled")
    templates = counted_side(placed.groupBy("host", "template").agg(bad, labelled))
    share = _smoothed(F.col("bad"), F.col("labelled"))
    learnt = F.when(share >= rejection_limit(templates), "block").otherwise("allow")
    return placed.join(templates, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", share.alias("blocked_share")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every row of ``pages``."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
