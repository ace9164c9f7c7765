"""Supervised account risk scoring with MLlib's random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmon.functions.ordered import bucketed_row_number
from txmon.operators.features import RISK_FEATURES, risk_feature_matrix

CATEGORY_SEVERITY = [("CRITICAL", 1), ("HIGH", 2), ("MEDIUM", 3), ("LOW", 4)]

FOREST_PARAMS = {
    "numTrees": 100,
    "featureSubsetStrategy": "sqrt",
    "seed": 42,
    # Shallow trees: with few fraud accounts, deep ones learn them by heart and
    # find no new ones.
    "maxDepth": 3,
    "maxBins": 64,
    "impurity": "gini",
    "maxMemoryInMB": 1024,
}


def stratified_split(profiles: DataFrame, label: str = "is_fraud", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``from_account``, the label and ``split`` ('train' or 'test'). In each
    class of n accounts exactly round(test_size * n) (halves up) are 'test':
    those with the lowest seeded hash of the account text. The choice depends
    only on the seed and the account, not on partitioning or row order.

    Accounts are ranked within hash-prefix buckets with offsets, so even a
    class that holds nearly all accounts is ranked in parallel."""
    keyed = profiles.select("from_account", label, F.xxhash64(F.lit(seed), "from_account").alias("_h"))
    ranked = bucketed_row_number(
        keyed,
        keys=[label],
        bucket=F.shiftright(F.col("_h"), 52),
        bucket_order=F.col("_bucket").asc(),
        order=[F.col("_h").asc(), F.col("from_account").asc()],
        out="_rank",
    )
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    test_n = F.floor(F.col("_n") * F.lit(test_size) + F.lit(0.5))
    # One row per class of a 0/1 label: always small enough to broadcast.
    sized = ranked.join(F.broadcast(sizes.select(label, test_n.alias("_test_n"))), label)
    return sized.select(
        "from_account",
        F.col(label).cast("int").alias(label),
        F.when(F.col("_rank") <= F.col("_test_n"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def balanced_class_weights(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per class: its training accounts and the weight N / (k * n_class), so
    every class carries the same total weight N / k."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_accounts"))
    everything = Window.partitionBy()
    total = F.sum("train_accounts").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    return counts.select(
        F.col(label).cast("int").alias(label),
        "train_accounts",
        (total.cast("double") / (classes * F.col("train_accounts")).cast("double")).alias("weight"),
    )


def model_inputs(profiles: DataFrame) -> DataFrame:
    """``from_account``, ``features`` (an MLlib vector of the ten risk inputs)
    and the label as a double."""
    matrix = risk_feature_matrix(profiles)
    return matrix.select(
        "from_account",
        array_to_vector("features").alias("features"),
        F.col("is_fraud").cast("double").alias("label"),
        "is_fraud",
    )


def fit_risk_model(train_inputs: DataFrame, weights: DataFrame, partitions: int = 32, **params) -> RandomForestClassificationModel:
    """A class-weighted random forest on the training accounts. The same rows,
    seed and ``partitions`` give the same forest."""
    weighted = train_inputs.join(F.broadcast(weights.select("is_fraud", "weight")), "is_fraud")
    # Bootstrap samples follow partitions and row order, so fix both.
    weighted = weighted.repartition(partitions, "from_account").sortWithinPartitions("from_account")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                **{**FOREST_PARAMS, **params})
    return rf.fit(weighted)


def risk_scores(inputs: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``risk_score``: 100 times the predicted fraud probability, rounded to 1
    place with halves to even; scoring is per account."""
    scored = model.transform(inputs)
    probability = vector_to_array("probability")[1]
    return scored.withColumn("risk_score", F.bround(probability * F.lit(100.0), 1)).drop(
        "rawPrediction", "probability", "prediction"
    )


def risk_categories(scored: DataFrame) -> DataFrame:
    """CRITICAL from 70, HIGH from 40, MEDIUM from 20, otherwise LOW (null
    scores included)."""
    s = F.col("risk_score")
    category = (
        F.when(s >= 70, F.lit("CRITICAL")).when(s >= 40, F.lit("HIGH")).when(s >= 20, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return scored.withColumn("risk_category", category)


def risk_distribution(categorised: DataFrame) -> DataFrame:
    """Accounts and share per non-empty category in severity order, with one
    bar mark per whole 2% of accounts."""
    severity = F.create_map(*[x for name, rank in CATEGORY_SEVERITY for x in (F.lit(name), F.lit(rank))])
    counts = categorised.groupBy("risk_category").agg(F.count(F.lit(1)).alias("accounts"))
    share = F.col("accounts").cast("double") * F.lit(100.0) / F.sum("accounts").over(Window.partitionBy())
    out = counts.select(
        "risk_category",
        severity[F.col("risk_category")].cast("int").alias("severity"),
        "accounts",
        share.alias("pct"),
    )
    return out.withColumn("bar", F.repeat(F.lit("█"), F.floor(F.col("pct") / F.lit(2.0)).cast("int")))


def top_risk_accounts(categorised: DataFrame, profiles: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest scores (ties by account) with profile fields and a
    confirmed or unconfirmed fraud status."""
    scored = categorised.where(F.col("risk_score").isNotNull()).select("from_account", "risk_score", "risk_category")
    top = scored.orderBy(F.desc("risk_score"), "from_account").limit(k)
    joined = top.join(
        profiles.select("from_account", "total_wires", "total_amount", "avg_amount", "mismatch_rate", "unique_banks",
                        "is_fraud"),
        "from_account",
    )
    return joined.select(
        "from_account", "total_wires", "total_amount", "avg_amount", "mismatch_rate", "unique_banks", "risk_score",
        "risk_category", "is_fraud",
        F.when(F.col("is_fraud") == 1, F.lit("CONFIRMED FRAUD")).otherwise(F.lit("unconfirmed")).alias("status"),
    )


def classification_report(predictions: DataFrame, truth: str = "is_fraud", predicted: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support for Legitimate (0) and Fraud (1),
    plus accuracy and macro and weighted averages. An undefined ratio is 0."""
    t, p = F.col(truth), F.col(predicted)
    counts = predictions.agg(
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))

    def f1(pr, rc):
        return F.when(pr + rc == 0, F.lit(0.0)).otherwise(F.lit(2.0) * pr * rc / (pr + rc))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    p0, r0 = ratio(tn, tn + fn), ratio(tn, s0)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, s1)
    staged = counts.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), total.alias("n"), ratio(tp + tn, total).alias("acc"),
    ).select("*", f1(F.col("p0"), F.col("r0")).alias("f0"), f1(F.col("p1"), F.col("r1")).alias("f1"))

    def weighted(a: str, b: str):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, precision, recall, f1_score, support):
        return F.struct(
            F.lit(name).alias("row_name"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1_score.cast("double").alias("f1_score"),
            support.cast("long").alias("support"),
        )

    half = F.lit(2.0)
    rows = F.array(
        row("Legitimate", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("Fraud", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / half, (F.col("r0") + F.col("r1")) / half,
            (F.col("f0") + F.col("f1")) / half, F.col("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("n")),
    )
    return staged.select(F.inline(rows))


def feature_importance(model: RandomForestClassificationModel, spark: SparkSession) -> DataFrame:
    """Mean impurity decrease per risk feature (normalised to sum to 1),
    largest first, with one bar mark per whole 0.02."""
    values = [float(v) for v in model.featureImportances.toArray()]
    rows = sorted(zip(RISK_FEATURES, values, strict=True), key=lambda r: (-r[1], r[0]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("bar", F.repeat(F.lit("█"), F.floor(F.col("importance") / F.lit(0.02)).cast("int")))
