"""URL filtering with a tree of path templates per host.

Rules decide the urls they fit, the longest rule first. The decisions are also
labels from which the rest is judged: paths are generalised into templates
whose variable segments are wildcards, branches of a host that behave alike
are merged, and a template is rejected when the smoothed share of blocked urls
among its labelled ones is over a half. A template with few labels leans on
its merged branch, that one on the same template at all hosts, and that on all
labelled urls.

Template statistics are sums by host and template, so a host that holds a
third of all urls is added up before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.storage import stored

#: Path segments that become a level of the tree; what follows them is one last wildcard.
LEVELS = 4
#: A segment is variable if a branch has so many children at least, with fewer than this many urls each.
CHILDREN, URLS_PER_CHILD = 8, 4
#: Labelled urls that the prior of a template counts for.
PRIOR_URLS = 4.0
#: Standard errors within which a branch behaves like its siblings.
ALIKE = 2.0


@dataclass(frozen=True)
class Rule:
    """``text`` is a host and a path prefix, as in ``example.org/a/``."""

    text: str
    block: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.text.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


RULES = (
    Rule("org/", False),
    Rule("example.org/es/", True),
    Rule("example.org/en/1", True),
    Rule("com/fr/", False),
    Rule("com/de/", True),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.concat(F.lit(" "), url), "://", 1)).otherwise(None)
    rest = F.coalesce(F.substr(url, F.length(rest) + 3), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _purity(blocked: Column, labelled: Column, prior: Column) -> Column:
    return (blocked + PRIOR_URLS * prior) / (labelled + PRIOR_URLS)


def template_tree(urls: DataFrame) -> DataFrame:
    """From ``host``, ``form`` (a path with its numbers masked), ``urls``,
    ``labelled`` and ``blocked`` sums: the ``template`` of each host and form."""
    nodes = urls.withColumn("segments", F.split(F.substring("form", 2, 1 << 30), "/")).withColumn("template", F.lit(""))
    for level in range(LEVELS):
        nodes = nodes.withColumn("segment", F.try_element_at("segments", F.lit(level + 1)))
        children = nodes.filter("segment is not null").groupBy("host", "template", "segment").agg(F.sum("urls").alias("urls"))
        variable = (
            children.groupBy("host", "template")
            .agg(F.count("segment").alias("children"), F.sum("urls").alias("urls"))
            .filter((F.col("children") >= CHILDREN) & (F.col("urls") < URLS_PER_CHILD * F.col("children")))
            .select("host", "template", F.lit("*").alias("wildcard"))
        )
        # Every level reads the one before three times, so it is stored.
        nodes = stored(nodes.join(variable, ["host", "template"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.coalesce("wildcard", "segment")))
        ).drop("wildcard", "segment"), "path-templates")
    return nodes.withColumn("template", F.when(F.size("segments") > LEVELS, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("segments")


def judge_templates(nodes: DataFrame) -> DataFrame:
    """The smoothed purity of every host's templates: the share of blocked urls."""
    total = nodes.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l")).first()
    overall = F.lit(((total["b"] or 0) + 1) / ((total["l"] or 0) + 2))
    sums = lambda by: nodes.groupBy(*by).agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    everywhere = sums(["template"]).select("template", _purity(F.col("blocked"), F.col("labelled"), overall).alias("everywhere"))
    # Siblings differ in their first segment only.
    branch = F.regexp_replace("template", "^/[^/]+/", "/*/")
    merged = sums(["host", "template"]).withColumn("branch", branch)
    pools = merged.groupBy("host", "branch").agg(F.sum("blocked").alias("pool_blocked"), F.sum("labelled").alias("pool_labelled"))
    share = (F.col("pool_blocked") + 1) / (F.col("pool_labelled") + 2)
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    alike = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - share) <= ALIKE * error
    pooled = alike & (F.col("labelled") > 0)
    return merged.join(pools, ["host", "branch"]).join(everywhere, "template").select(
        "host",
        "template",
        F.when(pooled, F.col("branch")).otherwise(F.col("template")).alias("merged_template"),
        _purity(F.when(pooled, F.col("pool_blocked")).otherwise(F.col("blocked")), F.when(pooled, F.col("pool_labelled")).otherwise(F.col("labelled")), F.col("everywhere")).alias("purity"),
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """Per row of ``pages``: id, ``host``, ``path``, the deciding ``rule`` (or
    null), ``verdict`` (allow or block), ``template`` and ``purity``.

    A tie in purity allows. Repeated rows are judged alike, and each counts.
    """
    host, path = host_and_path(F.col(url))
    longest = sorted(rules, key=lambda r: (-len(r.text), r.text))
    rows = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rule = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.text)) for r in longest))
    rows = rows.withColumn("rule", rule).withColumn("form", F.regexp_replace("path", "[0-9]+", "0"))
    blocked = F.col("rule").isin([r.text for r in rules if r.block])
    forms = rows.groupBy("host", "form").agg(
        F.count(F.lit(1)).alias("urls"), F.count("rule").alias("labelled"), F.sum(F.when(blocked, 1).otherwise(0)).alias("blocked")
    )
    nodes = template_tree(stored(forms, "path-forms"))
    verdicts = nodes.select("host", "form", "template").join(judge_templates(nodes), ["host", "template"])
    decided = F.when(F.col("rule").isNotNull(), blocked).otherwise(F.col("purity") > 0.5)
    return rows.join(verdicts, ["host", "form"], "left").select(
        id_column, "host", "path", "rule", F.when(decided, "block").otherwise("allow").alias("verdict"), F.col("merged_template").alias("template"), "purity"
    )
