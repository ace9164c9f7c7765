"""Fill-in-the-middle training texts: cut at line ends and reordered.

A learned rank index answers where a text's k-th line ends. It approximates the
line ends by straight segments with a bounded error and stores what is left of
each as a small residual, so a cut is predicted from its rank and then corrected
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import text_or_empty
from txmon.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters that a segment may miss a line end by.
MAX_ERROR = 120


class RankIndex:
    """Increasing offsets by rank, as segments of a line and exact residuals."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        firsts, bases, slopes = [], [], []
        at = 0
        while at < len(offsets):
            size, slope = self._segment(offsets, at, max_error)
            firsts.append(at)
            bases.append(offsets[at])
            slopes.append(slope)
            at += size
        self.firsts, self.bases, self.slopes = np.array(firsts, np.int64), np.array(bases, np.int64), np.array(slopes)
        residuals = offsets - self._predict(np.arange(len(offsets)))
        self.residuals = residuals.astype(np.min_scalar_type(-max_error - 2))

    @staticmethod
    def _segment(offsets: np.ndarray, at: int, max_error: int) -> tuple[int, float]:
        """Size and slope of the longest segment from ``at``: the slopes that
        suit all its offsets narrow down until none is left."""
        taken = 64
        while True:
            rises = offsets[at + 1 : at + taken] - offsets[at]
            steps = np.arange(1, len(rises) + 1)
            low = np.maximum.accumulate((rises - max_error) / steps)
            high = np.minimum.accumulate((rises + max_error) / steps)
            size = int(np.searchsorted(low > high, True))
            if size < len(rises) or at + taken >= len(offsets):
                return size + 1, (low[size - 1] + high[size - 1]) / 2 if size else 0.0
            taken *= 4

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def __len__(self) -> int:
        return len(self.residuals)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets with these ranks, from 0."""
        return self._predict(ranks) + self.residuals[ranks]


def line_ends(text: str) -> np.ndarray:
    """Where each line ends, in characters; the last may lack its line feed."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(letters == 10) + 1
    return ends if not text or text[-1] == "\n" else np.append(ends, len(letters))


def find_cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    """Lines of each text, and the ends of its prefix and middle."""
    found = np.zeros((len(texts), 3), np.int64)
    for row, text, a, b in zip(found, texts, one, two, strict=True):
        index = RankIndex(line_ends(text))
        ranks = np.sort([a % (len(index) + 1), b % (len(index) + 1)])
        row[0] = len(index)
        # No line before a cut: it lies at the text's start.
        row[1:][ranks > 0] = index.offsets(ranks[ranks > 0] - 1) if ranks[1] else 0
    return pd.DataFrame(found, columns=["n", "first", "second"])


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100, suffix_first: int = 50,
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)``, one row per
    input row: the text's number of lines, and the text with its middle last.

    ``rate`` percent of the texts are cut, the others stay ``plain``, as do
    empty texts and those that hold one of the marks. Of the cut ones,
    ``suffix_first`` percent have the form ``spm``, with the suffix before the
    prefix, the others ``psm``. Cuts and forms follow from ``seed`` and the id
    alone. A null text counts as empty, a null id as an empty one; equal rows
    give equal results."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(F.col(id_col).cast("string"))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"), F.array(*numbers).alias("drawn"))
    cuts = F.pandas_udf(find_cuts, "n long, first long, second long")
    rows = rows.withColumn("cuts", cuts("text", F.col("drawn")[0], F.col("drawn")[1]))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (F.col("drawn")[2] % 100 >= rate), "plain")
        .when(F.col("drawn")[3] % 100 < suffix_first, "spm").otherwise("psm")
    )
    first, second = F.col("cuts.first"), F.col("cuts.second")
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, second + 1))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    )
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cuts.n").alias("n"), "form", F.when(cut, first).alias("prefix_chars"),
        F.when(cut, second - first).alias("middle_chars"), output.alias("output"))


def restore_text(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "spm", parts[2]).otherwise(parts[1]), F.when(form == "spm", parts[1]).otherwise(parts[2])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle last, as sizes and digests, with a digest
    of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"))
