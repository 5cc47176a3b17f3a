"""URL filter: fixed host and path rules first, then trees of path templates.

A path's template has a wildcard for every segment that varies (a number or an identifier). The templates of
a host form a tree. URLs that a rule decides are the labelled examples; the share of blocked ones under a
branch, smoothed towards the branch above, says whether its other URLs are rejected. A branch whose share
does not differ from the branch above by more than chance is merged with it. The tree is followed down only
while the examples under a branch still disagree, so long paths cost nothing by themselves. Hosts without
labelled examples are judged by one tree of all hosts' templates together.

Defined results: a null URL or one without ``://`` has an empty host and path and is judged by the share of
all labelled URLs; repeated rows get equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresslab.llm.lookups import sized_lookup
from stresslab.session import cut_lineage
from stresslab.sources.tables import read_table

# (host, path prefix, verdict); a rule covers subdomains too, and the longest that fits wins.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
VARIABLE = r"[0-9]|^[0-9a-fA-F-]{16,}$"
# Examples that the branch above is worth when a branch's share is smoothed.
SMOOTHING = 5.0
# A branch stands on its own when its share is this many standard errors from the branch above.
DIFFERENT = 2.0
REJECT_ABOVE = 0.5


def split_url(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    after = F.expr(f"IF(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), '')")
    host = F.translate(F.regexp_extract(after, r"\A[^/?#]*", 0), upper, lower)
    path = F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(urls: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``rule`` and ``ruled`` (its verdict) to rows with ``host`` and ``path``; null where none fits."""
    choice = F.lit(None).cast("struct<rule: string, ruled: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        choice = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("ruled"))).otherwise(choice)
    return urls.withColumn("__choice", choice).select("*", "__choice.rule", "__choice.ruled").drop("__choice")


def path_template(path: str = "path") -> F.Column:
    """The path with a wildcard for each segment that varies, without empty segments."""
    segments = f"filter(split({path}, '/'), s -> s <> '')"
    return F.expr(f"array_join(transform({segments}, s -> concat('/', IF(s RLIKE '{VARIABLE}', '*', s))), '')")


def _follow(templates: DataFrame, share: float, n: int) -> DataFrame:
    """(place, template, branch, blocked_share) for ``templates`` (place, template, n, blocked).

    ``branch`` is the last branch on the way down whose share differs from the one above it. ``share`` and
    ``n`` are those of all examples. Examples count once: a branch with all those of the branch above adds nothing."""
    live = templates.select("*", F.lit("").alias("branch"), F.lit(share).alias("blocked_share"), F.lit(n).cast("long").alias("n_above"))
    settled, depth = None, 1
    while True:
        live = live.withColumn("here", F.substring_index("template", "/", depth))
        nodes = live.groupBy("place", "here").agg(F.sum("n").alias("n_here"), F.sum("blocked").alias("blocked_here"))
        above, here = F.col("blocked_share"), F.col("blocked_here") / F.col("n_here")
        differs = (F.col("n_here") > 0) & (F.col("n_here") < F.col("n_above"))
        differs = differs & F.when(F.col("n_here") > 0, F.abs(here - above) > DIFFERENT * F.sqrt(above * (1 - above) / F.col("n_here")))
        smoothed = (F.col("blocked_here") + SMOOTHING * above) / (F.col("n_here") + SMOOTHING)
        live = cut_lineage(live.join(sized_lookup(nodes), ["place", "here"]).select(
            "place", "template", "n", "blocked", F.when(differs, F.col("here")).otherwise(F.col("branch")).alias("branch"),
            F.when(differs, smoothed).otherwise(above).alias("blocked_share"), F.col("n_here").alias("n_above"),
            ((F.col("blocked_here") % F.greatest("n_here", F.lit(1)) > 0) & (F.col("here") != F.col("template"))).alias("mixed")))
        done = live.where("NOT mixed").select("place", "template", "branch", "blocked_share")
        settled = done if settled is None else settled.unionByName(done)
        live = live.where("mixed").drop("mixed")
        if live.isEmpty():
            return settled
        depth += 1


def learn_templates(urls: DataFrame) -> DataFrame:
    """(place, template, branch, blocked_share) for ``urls`` (host, template, ruled): one row per template of each
    host with labelled URLs, and one per template of all hosts together under the empty place."""
    counts = cut_lineage(urls.groupBy("host", "template").agg(F.count("ruled").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked")))
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")).first()
    labelled = sized_lookup(counts.where("host <> ''").groupBy("host").agg(F.sum("n").alias("__n")).where("__n > 0").select("host"))
    own = counts.join(labelled, "host").withColumnRenamed("host", "place")
    pooled = counts.groupBy("template").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).withColumn("place", F.lit(""))
    return _follow(own.unionByName(pooled), (whole["blocked"] + 1) / (whole["n"] + 2), whole["n"])


def judge_urls(urls: DataFrame) -> DataFrame:
    """Add ``verdict``, ``branch`` and ``blocked_share`` to ``urls`` (host, path, ruled)."""
    templated = cut_lineage(urls.withColumn("template", path_template()))
    learned = cut_lineage(learn_templates(templated))
    own = learned.where("place <> ''").select(F.col("place").alias("host"), "template", F.struct("branch", "blocked_share").alias("__own"))
    pooled = learned.where("place = ''").select("template", F.struct("branch", "blocked_share").alias("__pooled"))
    judged = (templated.join(sized_lookup(own), ["host", "template"], "left").join(sized_lookup(pooled), "template", "left")
              .withColumn("__learned", F.coalesce("__own", "__pooled")))
    verdict = F.coalesce("ruled", F.when(F.col("__learned.blocked_share") > REJECT_ABOVE, "block").otherwise("allow"))
    return judged.select(*urls.columns, verdict.alias("verdict"), "__learned.branch", "__learned.blocked_share")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    host, path = split_url()
    urls = read_table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    return judge_urls(apply_rules(urls)).select("page_id", "host", "path", "rule", "verdict", "branch", "blocked_share")
