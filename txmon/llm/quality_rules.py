"""Text quality filter as a learned decision list.

Each text gets counts that are easy to read (words, symbols, repeated lines and
passages, capitals and so on). From labelled documents, sequential covering
learns an ordered list of rules. A rule is a conjunction of thresholds on those
counts' shares; it is grown on one part of the labelled rows until it covers
few good texts, pruned on the other part, and kept if it stays precise there.
The rows that it covers are set aside before the next rule is learned. The list
becomes one conditional expression that Spark evaluates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import text_or_empty
from txmon.sources.tables import read_table, stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: At most this many labelled documents are read by the rule learner.
MAX_TRAINING_ROWS = 50_000
MIN_PRECISION = 0.9
MIN_COVERED = 5
MAX_CONDITIONS = 4

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_digits", "n_marks")
#: Shares that rules may test, as SQL over the counts.
MEASURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n + window, np.int64)
    marked = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    again[marked] += 1
    again[marked + window] -= 1
    return int(np.count_nonzero(np.cumsum(again)))


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS``. Only the six ASCII white-space characters
    part words; lines are parted by line feeds and count if they hold a word."""
    data = text.encode("utf-8", "replace")
    among = lambda chars: len(data) - len(data.translate(None, chars))
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - among(b" \t\n\x0b\x0c\r"), among(SYMBOLS), len(lines), len(lines) - len(set(lines)),
        repeated_words(words), len(set(words)), among(bytes(range(65, 91))), among(b"0123456789"), among(b".,;:!?"),
    )


def with_text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of each text; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), count(text_or_empty(text_col)).alias("c")).select("doc_id", "c.*")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.measure].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(len(table), bool))


def _grow(table: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until the rule covers
    no good text or gains nothing."""
    rule: Rule = ()
    inside = np.ones(len(table), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best, best_gain = None, 1e-9
        for measure in MEASURES:
            values = table[measure].to_numpy()
            cuts = np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33)))
            cuts = np.unique(np.concatenate([cuts, np.quantile(values[inside], np.linspace(0.02, 0.98, 25))]))
            for threshold in cuts:
                for above in (True, False):
                    held = inside & ((values > threshold) if above else (values <= threshold))
                    p, n = (held & bad).sum(), (held & ~bad).sum()
                    if p < MIN_COVERED:
                        continue
                    gain = p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0)))
                    if gain > best_gain:
                        best, best_gain = Condition(measure, above, float(threshold)), gain
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(table)
    return rule


def _worth(rule: Rule, table: pd.DataFrame, bad: np.ndarray) -> float:
    held = covers(rule, table)
    p, n = (held & bad).sum(), (held & ~bad).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(table: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """Ordered rules for bad texts from a table of ``MEASURES``, its rows in a
    fixed order. Two of three rows grow rules, the others prune and judge them."""
    rules: list[Rule] = []
    judge = np.arange(len(table)) % 3 == 2
    left = np.ones(len(table), bool)
    while (left & bad & ~judge).sum() >= MIN_COVERED:
        grow, prune = left & ~judge, left & judge
        rule = _grow(table[grow], bad[grow])
        if not rule:
            break
        shorter = [rule[:i] for i in range(1, len(rule) + 1)]
        rule = max(shorter, key=lambda r: (_worth(r, table[prune], bad[prune]), -len(r)))
        held = covers(rule, table) & left
        if (held & bad).sum() < MIN_PRECISION * held.sum() or _worth(rule, table[prune], bad[prune]) < 2 * MIN_PRECISION - 1:
            break
        rules.append(rule)
        left &= ~held
    return rules


def good_text(rules: list[Rule]) -> Column:
    """The decision list over count columns: false at the first rule that a text
    meets, true when none does."""
    branches = "".join(f" WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE{branches} ELSE true END") if rules else F.lit(True)


def fit_quality_rules(counts: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> list[Rule]:
    """Rules from documents' counts and a ``(doc_id, quality)`` table (0 bad,
    1 good; other values are skipped). Fits on the ``max_rows`` labelled
    documents with the lowest hash of their id."""
    sample = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    measures = [F.expr(sql).alias(name) for name, sql in MEASURES.items()]
    rows = counts.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", *measures).toPandas()
    rows = rows.assign(order=pd.util.hash_array(rows["doc_id"].to_numpy())).sort_values(["order", "doc_id"]).reset_index(drop=True)
    return learn_rules(rows[list(MEASURES)].astype(float), rows["quality"].to_numpy() == 0)


def apply_quality_rules(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``base_failed`` (too short, or mostly repeated passages) and
    ``kept``: false for those, else what the decision list says."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good_text(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    counts = stored(with_text_counts(read_table(spark, tables_dir, "documents")), "text_counts")
    return apply_quality_rules(counts, fit_quality_rules(counts, read_table(spark, tables_dir, "labels")))
