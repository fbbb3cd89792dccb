"""Document rates that bring the token share of each domain to a target."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import ensure_checkpoint_dir


def _words(text_col: str) -> Column:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), "")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id",
                      text_col: str = "text", features: int = 1 << 15, sample_rows: int = 10_000) -> DataFrame:
    """Add ``n_tokens`` (words between blanks and line ends) and ``posterior`` to every document.

    ``labelled`` has ``<id_col>, domain``; about ``sample_rows`` of its rows at most, drawn at
    random and joined to their texts, train a multinomial logistic model on hashed words.
    ``posterior`` follows the order of ``domains``.  Without a labelled document every domain is
    equally likely.  Null and empty texts have no tokens.
    """
    index = F.expr("array_position(array({}), domain) - 1".format(", ".join(f"'{d}'" for d in domains)))
    known = labelled.where(F.col("domain").isin(domains))
    total = known.count()
    counted = docs.withColumn("_words", _words(text_col)).withColumn("n_tokens", F.size("_words").cast("long"))
    drawn = (known.sample(min(1.0, sample_rows / max(total, 1)), seed=3)
             .select(F.col(id_col).alias("_id"), index.cast("double").alias("_label")))
    hashing = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features, binary=True)
    scaling = Normalizer(inputCol="_counts", outputCol="_features")
    words = (docs.select(F.col(id_col).alias("_id"), _words(text_col).alias("_words"))
             .join(F.broadcast(drawn), "_id"))
    # The bounded sample of hashed words sits in two partitions, so an iteration is one short stage.
    sample = scaling.transform(hashing.transform(words)).select("_features", "_label").repartition(2).persist()
    if sample.isEmpty():
        return counted.drop("_words").withColumn("posterior", F.array_repeat(F.lit(1.0 / len(domains)), len(domains)))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction", family="multinomial",
                               probabilityCol="_probability", rawPredictionCol="_raw", regParam=1e-4, maxIter=40).fit(sample)
    sample.unpersist()
    found = vector_to_array("_probability")
    seen = model.numClasses
    return (model.transform(scaling.transform(hashing.transform(counted)))
            .withColumn("posterior", F.array(*[found[i] if i < seen else F.lit(0.0) for i in range(len(domains))]))
            .drop("_words", "_counts", "_features", "_raw", "_probability", "_prediction"))


def document_rates(scored: DataFrame, targets: dict[str, float], steps: int = 60) -> DataFrame:
    """Add ``rate``, how often each document should be read, to documents with posteriors.

    Rates are nonnegative and start at 1.  Projected gradient steps lower the squared distance
    between each domain's expected tokens (rate x tokens x posterior, summed over all documents)
    and its target share of the present total.  Distances are measured in the metric given by how
    domains overlap in the documents whose rate is above 0, in which steps of length 1 settle
    within about ten; a domain that no text belongs to is left out.  The rate depends on a document's posterior alone,
    which is rounded to hundredths, so each step sums one small table of (posterior, tokens)
    instead of the documents, and the rates need no join to reach them.
    """
    weight = sum(targets.values())
    wanted = np.array(list(targets.values())) / weight
    ensure_checkpoint_dir(scored.sparkSession)
    placed = scored.withColumn("_cell", F.transform("posterior", lambda p: F.round(100 * p).cast("int")))
    # At most one row per point of the grid, so the steps below are single small tasks.
    cells = placed.groupBy("_cell").agg(F.sum("n_tokens").alias("tokens")).coalesce(1).checkpoint()
    p = [F.col("_cell")[k] / 100 for k in range(len(targets))]
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rate = F.lit(1.0)
    if total:
        share = F.col("tokens") / total
        in_use = F.when(F.col("_rate") > 0, share)
        sums = [F.sum(x * share * F.col("_rate")) for x in p] + [F.sum(a * b * in_use) for a in p for b in p]
        for _ in range(steps):
            found = np.array(cells.withColumn("_rate", rate).agg(*sums).first(), float)
            got, overlap = found[:len(p)], np.nan_to_num(found[len(p):]).reshape(len(p), len(p))
            move = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True) @ (got - wanted)
            if np.abs(move).max() < 1e-3:
                break
            rate = F.greatest(F.lit(0.0), rate - sum((x * float(m) for x, m in zip(p, move)), F.lit(0.0)))
    return placed.withColumn("rate", rate).drop("_cell")


def repeat_by_rate(rated: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each document as often as its ``rate`` says; a fraction is settled by a hash of the id."""
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    times = F.floor(F.col("rate") + chance).cast("int")
    return (rated.withColumn("_times", times).where("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_times", "_copy"))


# Shares of tokens wanted from ordinary, low-quality and toxic text.
TARGETS = {"clean": 0.98, "junk": 0.005, "toxic": 0.015}


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity marks; rows without an id or a mark are left out."""
    domain = F.expr("case when toxic = 1 then 'toxic' when quality = 0 then 'junk' when quality = 1 then 'clean' end")
    return labels.select("doc_id", domain.alias("domain")).dropna()


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, domain posteriors and reading rate of every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    labelled = domain_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    ensure_checkpoint_dir(spark)
    # Kept without the texts, so that the gradient steps and the result score each text once.
    scored = domain_posteriors(docs, labelled, list(TARGETS)).drop("text").checkpoint()
    return document_rates(scored, TARGETS)
