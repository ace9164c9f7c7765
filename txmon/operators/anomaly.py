"""Unsupervised anomaly detection: an isolation forest on Spark.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008):

1. **Sample.** psi = min(max_samples, rows). A pool of ``n_trees * psi`` rows is
   drawn by the lowest seeded hash of ``txn_id`` (a hash filter first keeps the
   candidates to a small multiple of the pool, so no task merges more than
   that). Pool rows are dealt to trees in turn; with fewer rows than the pool,
   rows are reused so each tree still gets psi distinct rows. The sample is
   bounded by ``n_trees * psi`` at any table size.
2. **Grow.** One ``applyInPandas`` group per tree builds it with NumPy: a random
   non-constant feature, a uniform split point in its range, until one row,
   identical rows, or depth ceil(log2 psi). At most ``2 * psi - 1`` nodes per
   tree.
3. **Score.** The forest (at most ``n_trees * (2 psi - 1)`` nodes) is
   broadcast and a vectorised pandas UDF walks whole Arrow batches. A row's
   path length is its leaf depth plus c(leaf size); the raw score is
   ``-2 ** (-mean(h) / c(psi))``, lower is more anomalous.
4. **Offset.** The ``contamination`` quantile of the training rows' raw
   scores, found exactly by distributed selection
   (:func:`txmon.functions.quantiles.exact_percentile`) or approximately.
   ``anomaly_score`` is raw minus offset; a negative score is flagged.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txmon.functions.workers import pickle_package_by_value, spread_for_python
from txmon.sources.tables import stored
from txmon.functions.money import percent, round_half_away
from txmon.functions.quantiles import approx_percentile, exact_percentile

pickle_package_by_value()

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("feature", T.IntegerType(), False),
        T.StructField("threshold", T.DoubleType(), False),
        T.StructField("left", T.IntegerType(), False),
        T.StructField("right", T.IntegerType(), False),
        T.StructField("size", T.IntegerType(), False),
        T.StructField("depth", T.IntegerType(), False),
    ]
)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary
    search tree of n nodes; c(1) = 0, c(2) = 1."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    m = n[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes ``(node_id, feature, threshold, left, right, size, depth)`` of
    one isolation tree over the rows of ``x``; leaves have feature -1."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        rows, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(rows), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if len(rows) <= 1 or depth >= max_depth:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            continue
        feature = int(rng.choice(varying))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] <= threshold
        nodes[node_id][1] = feature
        nodes[node_id][2] = threshold
        stack.append((rows[~go_left], depth + 1, node_id, True))
        stack.append((rows[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForest:
    """A fitted forest: its node table (small, bounded by the tree count and
    sample size), the sample size psi and the score offset."""

    nodes: pd.DataFrame
    psi: int
    offset: float
    n_trees: int
    seed: int
    contamination: float

    def arrays(self) -> dict[str, np.ndarray]:
        """Node attributes as ``[tree, node]`` arrays, padded with leaves."""
        width = int(self.nodes["node_id"].max()) + 1
        shape = (self.n_trees, width)
        out = {
            "feature": np.full(shape, -1, dtype=np.int64),
            "threshold": np.zeros(shape),
            "left": np.zeros(shape, dtype=np.int64),
            "right": np.zeros(shape, dtype=np.int64),
            "size": np.ones(shape),
            "depth": np.zeros(shape),
        }
        t = self.nodes["tree_id"].to_numpy()
        k = self.nodes["node_id"].to_numpy()
        for name in out:
            out[name][t, k] = self.nodes[name].to_numpy()
        out["leaf_path"] = out["depth"] + average_path_length(out["size"])
        out["normaliser"] = np.array(average_path_length(self.psi))
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table and parameters (Parquet and JSON) to ``path``."""
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, "nodes")
        )
        meta = {"psi": self.psi, "offset": self.offset, "n_trees": self.n_trees, "seed": self.seed,
                "contamination": self.contamination}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForest:
        nodes = spark.read.parquet(os.path.join(path, "nodes")).toPandas()
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        return cls(nodes=nodes, **meta)


def _uniform_hash(seed: int, *cols: str) -> F.Column:
    """A seeded pseudo-random number in [0, 1) from the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def sample_for_trees(features: DataFrame, n_trees: int, psi: int, seed: int, n_rows: int) -> DataFrame:
    """``tree_id``, ``txn_id`` and ``features`` of each tree's sample."""
    pool_size = min(n_rows, n_trees * psi)
    u = _uniform_hash(seed, "txn_id")
    keep = min(1.0, (3.0 * pool_size + 1000.0) / max(n_rows, 1))
    candidates = features.select("txn_id", "features", u.alias("_u")).where(F.col("_u") < keep)
    pool = candidates.orderBy("_u", "txn_id").limit(pool_size)
    # The pool is at most n_trees * psi rows, so numbering it in one window is
    # bounded; slots then deal rows to trees without a cross join.
    ranked = pool.withColumn("_k", F.row_number().over(Window.orderBy("_u", "txn_id")) - 1)
    size = F.max("_k").over(Window.partitionBy()) + 1
    ranked = ranked.withColumn("_m", size)
    copies = F.sequence(F.lit(0), F.ceil(F.lit(float(n_trees * psi)) / F.col("_m")).cast("int") - 1)
    dealt = ranked.select("txn_id", "features", "_k", "_m", F.explode(copies).alias("_copy"))
    slots = dealt.select("txn_id", "features", (F.col("_k") + F.col("_copy") * F.col("_m")).alias("_slot"))
    return slots.where(F.col("_slot") < n_trees * psi).select(
        (F.col("_slot") / psi).cast("int").alias("tree_id"), "txn_id", "features"
    )


def grow_forest(
    features: DataFrame, n_trees: int = 100, max_samples: int = 256, contamination: float = 0.01, seed: int = 42,
) -> IsolationForest:
    """Grow the trees on ``txn_id`` / ``features`` (``array<double>``) rows,
    with an offset of 0. Labels are not used."""
    n_rows = features.count()
    if n_rows == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(max_samples, n_rows)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    sample = sample_for_trees(features, n_trees, psi, seed, n_rows)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("txn_id")
        tree_id = int(pdf["tree_id"].iloc[0])
        x = np.stack(pdf["features"].to_numpy()).astype(float)
        rng = np.random.default_rng([seed, tree_id])
        rows = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out

    nodes = sample.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA).toPandas()
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    return IsolationForest(nodes=nodes, psi=psi, offset=0.0, n_trees=n_trees, seed=seed, contamination=contamination)


def fit_and_score(features: DataFrame, exact_offset: bool = True, **params) -> tuple[IsolationForest, DataFrame]:
    """Grow a forest, score every row once, and fix the forest's offset at the
    ``contamination`` quantile of these raw scores. Returns the forest and the
    rows with ``raw_score``, stored without their features."""
    forest = grow_forest(features.select("txn_id", "features"), **params)
    raw = stored(raw_scores(features, forest).drop("features"), "raw_anomaly_scores")
    percentile = exact_percentile if exact_offset else approx_percentile
    forest.offset = percentile(raw, "raw_score", forest.contamination)
    return forest, raw


def fit_isolation_forest(features: DataFrame, exact_offset: bool = True, **params) -> IsolationForest:
    """A forest fitted on ``txn_id`` / ``features`` rows with its offset; takes
    the parameters of :func:`grow_forest`."""
    return fit_and_score(features.select("txn_id", "features"), exact_offset, **params)[0]


#: Rows that walk the trees together, few enough that their places stay in the processor's cache.
WALK_ROWS = 256


def walk_tables(forest: IsolationForest) -> dict[str, np.ndarray]:
    """The forest's nodes in one row each, for :func:`walk`. A node has two next
    nodes, and a leaf is its own next one."""
    m = forest.arrays()
    trees, width = m["feature"].shape
    own = np.arange(trees * width).reshape(trees, width)
    inner, first = m["feature"] >= 0, own[:, :1]
    following = np.stack([np.where(inner, first + m[side], own) for side in ("left", "right")], axis=-1)
    return {
        "roots": own[:, 0], "feature": np.where(inner, m["feature"], 0).ravel(), "threshold": m["threshold"].ravel(), "next": following.ravel(),
        "leaf_path": m["leaf_path"].ravel(), "steps": m["depth"].max().astype(int), "normaliser": m["normaliser"]}


def walk(m: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The raw scores of the rows of ``x``."""
    out = np.empty(len(x))
    for begin in range(0, len(x), WALK_ROWS):
        rows = x[begin : begin + WALK_ROWS]
        values, row_start = rows.ravel(), np.arange(len(rows))[:, None] * x.shape[1]
        node = np.tile(m["roots"], (len(rows), 1))
        for _ in range(m["steps"]):
            is_left = values.take(row_start + m["feature"].take(node)) <= m["threshold"].take(node)
            node = m["next"].take(2 * node + ~is_left)
        out[begin : begin + WALK_ROWS] = m["leaf_path"].take(node).mean(axis=1)
    return -np.power(2.0, -out / float(m["normaliser"]))


def _score_function(spark: SparkSession, forest: IsolationForest):
    model = spark.sparkContext.broadcast(walk_tables(forest))

    @F.pandas_udf(T.DoubleType())
    def score(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(walk(model.value, np.stack(features.to_numpy()).astype(float)))

    return score


def raw_scores(features: DataFrame, forest: IsolationForest) -> DataFrame:
    """Adds ``raw_score`` = -2^(-mean path / c(psi)) to each row."""
    spark = features.sparkSession
    return spread_for_python(features).withColumn("raw_score", _score_function(spark, forest)(F.col("features")))


def anomaly_scores(features: DataFrame, forest: IsolationForest) -> DataFrame:
    """``txn_id``, ``anomaly_score`` (raw minus the saved offset; lower is
    more anomalous) and the flags. Row by row, so any subset or partitioning
    of the input scores the same."""
    scored = raw_scores(features, forest).select(
        "txn_id", (F.col("raw_score") - F.lit(forest.offset)).alias("anomaly_score")
    )
    return flag_anomalies(scored)


def flag_anomalies(scored: DataFrame) -> DataFrame:
    """``ai_prediction`` -1 and ``ai_flag`` SUSPICIOUS for a negative
    ``anomaly_score``, otherwise (null included) 1 and NORMAL."""
    suspicious = F.coalesce(F.col("anomaly_score") < 0, F.lit(False))
    return scored.withColumn("ai_prediction", F.when(suspicious, F.lit(-1)).otherwise(F.lit(1))).withColumn(
        "ai_flag", F.when(suspicious, F.lit("SUSPICIOUS")).otherwise(F.lit("NORMAL"))
    )


def anomaly_summary(flagged: DataFrame) -> DataFrame:
    """Rows scanned, rows flagged, known fraud and the flag percentage."""
    agg = flagged.agg(
        F.count(F.lit(1)).alias("rows_scanned"),
        F.count_if(F.col("ai_prediction") == -1).alias("rows_flagged"),
        F.coalesce(F.sum("is_laundering"), F.lit(0)).cast("long").alias("known_fraud"),
    )
    return agg.withColumn("flag_pct", round_half_away(percent("rows_flagged", "rows_scanned"), 2))


def anomaly_confusion(flagged: DataFrame) -> DataFrame:
    """TP, FP, TN and FN of the flags against the label, with recall and
    precision percentages (1 place). Precision is 0 with no flags; both are
    null with no known fraud. Rows with a null label are in no cell."""
    flag, label = F.col("ai_prediction") == -1, F.col("is_laundering")
    agg = flagged.agg(
        F.count_if(flag & (label == 1)).alias("tp"),
        F.count_if(flag & (label == 0)).alias("fp"),
        F.count_if(~flag & (label == 0)).alias("tn"),
        F.count_if(~flag & (label == 1)).alias("fn"),
    )
    actual = F.col("tp") + F.col("fn")
    predicted = F.col("tp") + F.col("fp")
    recall = round_half_away(percent("tp", actual), 1)
    precision = F.when(predicted == 0, F.lit(0.0)).otherwise(round_half_away(percent("tp", predicted), 1))
    return agg.select(
        "tp", "fp", "tn", "fn",
        F.when(actual == 0, F.lit(None).cast("double")).otherwise(recall).alias("recall_pct"),
        F.when(actual == 0, F.lit(None).cast("double")).otherwise(precision).alias("precision_pct"),
    )


def top_anomalies(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest scores (ties by ``txn_id``) with payment details."""
    return (
        scored.where(F.col("anomaly_score").isNotNull())
        .orderBy("anomaly_score", "txn_id")
        .limit(k)
        .select("txn_id", "from_account", "from_bank", "to_bank", "amount_paid", "payment_format",
                "currency_mismatch", "anomaly_score", "is_laundering")
    )


def anomalies_by_format(flagged: DataFrame) -> DataFrame:
    """Flagged rows and known fraud among them per payment format (presented
    by flagged count descending)."""
    return (
        flagged.where((F.col("ai_prediction") == -1) & F.col("payment_format").isNotNull())
        .groupBy("payment_format")
        .agg(
            F.count(F.lit(1)).alias("ai_flagged"),
            F.coalesce(F.sum("is_laundering"), F.lit(0)).cast("long").alias("actual_fraud"),
        )
    )


def caught_fraud(flagged: DataFrame) -> DataFrame:
    """Known laundering payments that were flagged."""
    return flagged.where((F.col("ai_prediction") == -1) & (F.col("is_laundering") == 1)).select(
        "txn_id", "from_account", "from_bank", "amount_paid", "payment_format", "anomaly_score"
    )


def offset_approx(scored: DataFrame, q: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``q`` quantile of ``raw_score`` for inputs too large for an
    exact quantile (rank error at most ``n / accuracy``), with the number of
    scores and of scores strictly below it."""
    offset = approx_percentile(scored, "raw_score", q, accuracy)
    return scored.where(F.col("raw_score").isNotNull()).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.lit(offset).cast("double").alias("offset"),
        F.count_if(F.col("raw_score") < F.lit(offset)).alias("flagged_rows"),
    )
