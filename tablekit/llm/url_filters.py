"""Url verdicts from host rules and, where no rule fits, from trust spread over links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path prefixes with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{rest}"))
        found = F.when(fits, rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(u, v, n)``: pages of host u that link to another host v with an absolute address."""
    target = F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(r"""(?i)\b(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1)),
        lambda h: F.translate(h, UPPER, LOWER))))
    return (pages.select(host_and_path(F.col("url"))[0].alias("u"), target.alias("v"))
            .where("u <> '' and u <> v").groupBy("u", "v").agg(F.count("*").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` has ``host, kind`` ('trust' or 'distrust'); the seeds of a kind share its restart
    weight.  Returns ``host, trust, distrust`` for every host reached.  Rank of hosts without
    onward links returns to no one, which lowers all scores of a kind alike.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.lit("trust").alias("kind"), "u", "v", "n")
             .union(links.select(F.lit("distrust"), F.col("v"), F.col("u"), F.col("n"))))
    out = edges.groupBy("kind", "u").agg(F.sum("n").alias("out"))
    edges = edges.join(out, ["kind", "u"]).select("kind", "u", "v", (F.col("n") / F.col("out")).alias("share")).checkpoint()
    sizes = seeds.groupBy("kind").agg(F.count("*").alias("size"))
    start = seeds.join(sizes, "kind").select("kind", "host", (1 / F.col("size")).alias("score")).checkpoint()
    restart = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    rank = start
    for step in range(1, steps + 1):
        moved = (rank.join(edges.withColumnRenamed("u", "host"), ["kind", "host"])
                 .select("kind", F.col("v").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")))
        rank = moved.union(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0 or step == steps:
            rank = rank.checkpoint()
    return rank.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
                                      for k in ("trust", "distrust")])


def url_verdicts(pages: DataFrame, rules: dict[str, str] | None = None, least_balance: float = 0.0) -> DataFrame:
    """Allow or block every page of ``page_id, url, html``.

    Where a rule fits, its verdict holds.  The other urls follow their host: hosts with pages that
    a rule allows are trusted, hosts with pages that a rule blocks are not, a host with both
    leans to neither, and both kinds of trust spread over the links between hosts.  A host is
    blocked when its trust less its distrust is under ``least_balance``; a host that nothing
    reaches is allowed, as are urls without a host.

    Returns ``page_id, host, path, rule, verdict, trust, distrust``, one row per input row.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    seeds = (judged.where("rule is not null and host <> ''").groupBy("host")
             .agg(F.min(allowed).alias("all"), F.max(allowed).alias("some")).where(F.col("all") == F.col("some"))
             .select("host", F.when(F.col("all"), "trust").otherwise("distrust").alias("kind")))
    scores = spread(host_links(pages), seeds)
    balance = F.coalesce(F.col("trust") - F.col("distrust"), F.lit(least_balance))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return (judged.join(scores, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, F.when(balance < least_balance, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
