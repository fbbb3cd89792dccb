"""Quality rules run as a short-circuit cascade, cheapest rejection first."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\\x20\\x09-\\x0D]+"

# Reject conditions over text, words and the counts of text_counts.
RULES = {
    "many_symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines",
    "few_words": "4 * size(array_distinct(words)) < least(n_words, 200)",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 0.4 * word_chars",
    "few_letters": "length(regexp_replace(text, '[^\\\\p{L}]+', '')) < 0.6 * word_chars",
    "exclamations": "length(regexp_replace(text, '[^!?]+', '')) > 0.3 * n_words",
}


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules share to every document, over its whole text.

    ``words`` (array), ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words inside a five-word window that the text holds twice or
    more).  A null text counts as empty.
    """
    counted = (docs.withColumn("text", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
               .withColumn("words", F.expr(f"array_remove(split(text, '{SPACE}'), '')"))
               .withColumn("lines", F.expr(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
               .withColumn("two", F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))"))
               .withColumn("four", F.expr("zip_with(two, slice(two, 3, size(two)), (a, b) -> xxhash64(a, b))"))
               .withColumn("windows", F.expr(
                   "case when size(words) > 5 then slice(zip_with(four, slice(words, 5, size(words)), "
                   "(a, b) -> xxhash64(a, b)), 1, size(words) - 4) end")))
    # The row number is never negative.  Being nondeterministic, it keeps a later filter from being
    # pushed below this step, which would copy the array's expression into the lambda reading it.
    placed = counted.withColumn("placed", F.expr(
        "case when size(array_distinct(windows)) < size(windows) and monotonically_increasing_id() >= 0 then "
        "sort_array(transform(windows, (h, i) -> struct(h, i))) end"))
    repeated = placed.withColumn("repeated", F.expr(
        "sort_array(transform(filter(placed, (x, j) -> "
        "get(placed, j - 1).h <=> x.h or get(placed, j + 1).h <=> x.h), x -> x.i))"))
    return repeated.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.expr("length(regexp_replace(text, '[^#*$%&|<>]+', ''))").cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": F.expr("size(lines) - size(array_distinct(lines))").cast("long"),
        "n_repeat_words": F.expr(
            "coalesce(aggregate(repeated, struct(-5 as at, 0L as n), "
            "(s, i) -> struct(i as at, s.n + least(5, i - s.at) as n), s -> s.n), 0L)"),
    }).drop("lines", "two", "four", "windows", "placed", "repeated")


def rule_order(docs: DataFrame, text_col: str, rules: dict[str, str], sample_rows: int = 2000) -> list[str]:
    """Rules by rejected rows per second, highest first, measured on a random sample.

    The order changes only how long the cascade takes, never its verdict.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = text_counts(docs.select(text_col).sample(share, seed=11), text_col).persist()

    def seconds(condition: Column) -> float:
        began = time.perf_counter()
        sample.agg(F.count_if(condition)).first()
        return time.perf_counter() - began

    try:
        shares = sample.agg(*[F.count_if(F.expr(r)).alias(name) for name, r in rules.items()]).first()
        base = min(seconds(F.lit(False)) for _ in range(2))
        cost = {name: max(min(seconds(F.expr(r)) for _ in range(2)) - base, 1e-3) for name, r in rules.items()}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-shares[name] / cost[name], name))


def quality_verdicts(docs: DataFrame, text_col: str = "text", rules: dict[str, str] | None = None,
                     min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Judge every document: ``docs`` plus the counts, ``base_failed`` and ``kept``.

    A document fails the base when it has fewer than ``min_words`` words or when more than
    ``max_repeat_percent`` percent of them stand in repeated windows; null and empty texts
    do.  The others run through ``rules`` (SQL reject conditions by name) in the measured
    order and stop at the first that rejects.  One row comes back per input row, repeated
    rows included; input columns named like a count are replaced.
    """
    rules = RULES if rules is None else rules
    source = docs.select(*[c for c in docs.columns if c != text_col], F.col(text_col).cast("string").alias("_text"))
    base = F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat_percent} * n_words")
    verdict = F.when(F.col("base_failed"), False)
    for name in rule_order(docs, text_col, rules):
        verdict = verdict.when(F.expr(rules[name]), False)
    return (text_counts(source, "_text").withColumn("base_failed", base)
            .withColumn("kept", verdict.otherwise(True)).drop("words", "text").withColumnRenamed("_text", text_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                         "n_repeat_words", "base_failed", "kept")
