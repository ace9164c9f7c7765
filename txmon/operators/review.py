"""Which payments reviewers should see first: a forest learned from earlier
labelled payments scores each payment.

Inputs are the payment itself (amount, format, currencies) and how much its
sender has laundered before. A training payment never sees its own label: it is
told only what its sender did in the other folds of the training payments.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmon.functions.joins import broadcast_if_small, join_lookup
from txmon.functions.positions import mark_first

FOLDS = 5
#: The forest learns from at most this many laundering payments, and this many others for each of them.
MAX_LAUNDERING, OTHERS = 200_000, 20
FOREST_PARAMS = {"numTrees": 60, "maxDepth": 7, "maxBins": 64, "minInstancesPerNode": 5, "seed": 42}
#: Scores are rounded to this many places.
SCORE_PLACES = 5


def split_by_time(tx: DataFrame, test_part: int = 5) -> DataFrame:
    """Adds ``split``: 'test' for the last ``1/test_part`` of the payments
    (rounded down) by time (nulls first), then id, and 'train' for the others."""
    n = tx.count()
    marked = mark_first(tx, "timestamp", n - n // test_part, "is_train")
    return marked.withColumn("split", F.when(F.col("is_train"), "train").otherwise("test")).drop("is_train")


def payment_inputs(tx: DataFrame) -> DataFrame:
    """``txn_id, split, is_laundering, features`` for payments with a ``split``.
    Labels count only where the split is 'train'."""
    fold = F.pmod(F.xxhash64("txn_id"), F.lit(FOLDS)).cast("int")
    rows = tx.withColumn("fold", F.when(F.col("split") == "train", fold).otherwise(FOLDS))
    known = rows.where("split = 'train' AND is_laundering IS NOT NULL")
    sums = [F.sum("is_laundering").alias("laundered"), F.count(F.lit(1)).alias("paid")]

    by_format = known.groupBy("payment_format").agg((F.sum("is_laundering") / F.count(F.lit(1))).alias("format_rate"))
    by_fold = known.groupBy("from_account", "fold").agg(*sums)
    senders = by_fold.groupBy("from_account").agg(
        F.sum("laundered").alias("laundered"), F.sum("paid").alias("paid"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("laundered", "paid")))).alias("folds"))
    senders = senders.where("laundered > 0 AND from_account IS NOT NULL")

    joined = join_lookup(rows.join(broadcast_if_small(by_format), "payment_format", "left"), senders, "from_account", "txn_id")
    own = F.col("folds")[F.col("fold")]
    laundered, paid = (F.coalesce(F.col(c) - F.coalesce(own[c], F.lit(0)), F.lit(0)) for c in ("laundered", "paid"))
    mismatch = F.col("payment_currency") != F.col("receiving_currency")
    amount = F.greatest(F.coalesce("amount_paid", F.lit(0.0)), F.lit(0.0))
    features = [
        F.log1p(F.when(F.isnan(amount), 0.0).otherwise(amount)), F.col("format_rate"), mismatch,
        F.col("amount_paid").between(9_000, 9_999), F.col("from_account") == F.col("to_account"), F.col("from_bank") == F.col("to_bank"),
        laundered, laundered / (paid + 5),
    ]
    values = F.array(*[F.coalesce(f.cast("double"), F.lit(0.0)) for f in features])
    return joined.select("txn_id", "split", "is_laundering", array_to_vector(values).alias("features"))


def fit_payment_model(inputs: DataFrame, max_laundering: int = MAX_LAUNDERING) -> RandomForestClassificationModel | None:
    """A forest for the training payments, or None when they don't hold both
    labels. The sample follows from the ids, so equal inputs give equal forests."""
    train = inputs.where("split = 'train' AND is_laundering IS NOT NULL")
    bad, good = train.agg(F.count_if(F.col("is_laundering") == 1), F.count_if(F.col("is_laundering") != 1)).first()
    if not bad or not good:
        return None
    draw = F.pmod(F.xxhash64(F.lit("sample"), "txn_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("is_laundering") == 1, max_laundering / bad).otherwise(OTHERS * min(bad, max_laundering) / good)
    sample = train.where(draw < share).select("txn_id", "features", F.col("is_laundering").cast("double").alias("label"))
    # Bootstrap samples follow partitions and row order, so both are fixed.
    sample = sample.repartition(16, "txn_id").sortWithinPartitions("txn_id")
    return RandomForestClassifier(**FOREST_PARAMS).fit(sample)


def laundering_probability(inputs: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """``txn_id, split, is_laundering, laundering_probability``; without a model
    every payment scores 0."""
    if model is None:
        return inputs.select("txn_id", "split", "is_laundering", F.lit(0.0).alias("laundering_probability"))
    probability = F.round(vector_to_array("probability")[1], SCORE_PLACES)
    return model.transform(inputs).select("txn_id", "split", "is_laundering", probability.alias("laundering_probability"))


def review_quality(scored: DataFrame, share: float = 0.01) -> DataFrame:
    """One row on the ``share`` of test payments with the highest scores (ties by
    id): how many there are, and their recall and precision. An undefined ratio is
    null."""
    test = scored.where("split = 'test'").withColumn("rank", -F.col("laundering_probability"))
    marked = mark_first(test, "rank", int(test.count() * share), "reviewed")
    caught, bad = F.count_if(F.col("reviewed") & (F.col("is_laundering") == 1)), F.count_if(F.col("is_laundering") == 1)
    reviewed = F.count_if("reviewed")
    return marked.agg(reviewed.alias("reviewed"), caught.alias("caught"), F.try_divide(caught, bad).alias("recall"),
                      F.try_divide(caught, reviewed).alias("precision"))
