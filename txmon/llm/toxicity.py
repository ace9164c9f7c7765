"""Toxicity scores that see through disguised spelling.

Writers hide words as ``1d10t``, ``s t u p i d``, ``stuupid`` or ``id-iot``.
Stretches that look disguised, and words with the outline of a lexicon word, are
decoded. A stretch becomes a lattice: every character may stand for itself or for letters
it is used for, separators may vanish, and repeats may collapse. A Viterbi
search finds the likeliest letters under a character 4-gram model of the whole
corpus. The plain and the restored words are then looked up in a lexicon of
words that labelled toxic texts favour, and a logistic curve turns the evidence
into a probability.

Learning uses labelled documents outside the held-out fourth (CRC-32 of the id
written as text, modulo 4, is 2): one part for the lexicon, another for the
curve.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import free_name, text_or_empty
from txmon.sources.tables import read_table, stored

TOXIC_FROM = 0.3
FOLDS, HELD_OUT_FOLD, CURVE_FOLD = 4, 2, 3
#: At most this many labelled documents are used for learning.
MAX_TRAINING_ROWS = 200_000
#: A lexicon word stands in this many toxic texts at least, with these odds.
MIN_TOXIC_TEXTS = 3
MIN_LOG_ODDS = 2.5
STEM_LETTERS = 5

#: Letters that other characters are used for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
SEPARATORS = " .-_*"
SUBSTITUTE_COST, REPEAT_COST, SEPARATOR_COST = 0.5, 0.5, 0.0
ORDER, SYMBOLS = 4, 27

WORD = re.compile(r"[^\W\d_]+")
_MARKS = re.escape("".join(LOOKALIKES))
#: Letters mixed with lookalikes, letters repeated three times or more, and single letters set apart.
DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[{_MARKS}]{{0,3}}[^\W\d_]+[{_MARKS}]+(?=[^\W\d_]|[0-9])[^\W_{_MARKS}]*(?:[{_MARKS}]*[^\W\d_])*[0-9$]*"
    rf"|[0-9@$!|]{{1,2}}[^\W\d_]{{2,}}(?:[{_MARKS}]*[^\W\d_])*"
    rf"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
    rf"|(?:[^\W_][ .\-_*]){{3,}}[^\W_](?![^\W_]))")


def outline_table() -> tuple[bytes, bytes]:
    """For Latin-1 text, what is left of each character in an outline, and which
    characters go: letters that share a lookalike are one, accents and marks go,
    white space stays."""
    kept = {}
    for point in range(256):
        base = unicodedata.normalize("NFD", chr(point))[0].lower()
        if chr(point).isspace():
            kept[point] = " "
        elif "a" <= base <= "z":
            kept[point] = base
    kept |= {ord(mark): letters[0] for mark, letters in LOOKALIKES.items() if ord(mark) < 256 and len(letters) < 3}
    same = {"l": "i", "b": "g"}
    table = bytes(ord(same.get(kept.get(p, " "), kept.get(p, " "))) for p in range(256))
    return table, bytes(p for p in range(256) if p not in kept)


OUTLINE = outline_table()
REPEATED = re.compile(rb"(\S)\1+")
DOUBLED = re.compile(r"(\S)\1")


def outlines(text: str) -> bytes:
    """The words of a text as they look without disguise: ``st.uup1d`` and
    ``stupid`` have the same outline. Letters beyond Latin-1 have none."""
    return REPEATED.sub(rb"\1", text.encode("latin-1", "replace").translate(*OUTLINE))


def lexicon_outlines(lexicon: dict[str, float]) -> dict[bytes, set[str]]:
    """The lexicon's words by their outline, and by that with an s."""
    looks: dict[bytes, set[str]] = {}
    for word in lexicon:
        if not word.endswith("-") and len(word) > 3:
            for end in ("", "s"):
                looks.setdefault(outlines(word + end), set()).add(word)
    return looks


def letter_codes() -> np.ndarray:
    """Code of each character below U+0250: 1-26 for a-z in either case and with
    any accent, 0 (a word's edge) for all others."""
    codes = np.zeros(0x251, np.int64)
    for point in range(0x250):
        base = unicodedata.normalize("NFD", chr(point))[0].lower()
        if "a" <= base <= "z":
            codes[point] = ord(base) - 96
    return codes


def count_grams(texts: list[str], codes: np.ndarray) -> np.ndarray:
    """Counts of all runs of four letter codes in the texts."""
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), "<u4")
    letters = codes[np.minimum(points, 0x250)]
    letters = letters[np.concatenate([[True], (letters[1:] | letters[:-1]) > 0])]
    padded = np.concatenate([np.zeros(ORDER - 1, np.int64), letters])
    keys = np.zeros(len(letters), np.int64)
    for i in range(ORDER):
        keys = keys * SYMBOLS + padded[i : i + len(letters)]
    return np.bincount(keys, minlength=SYMBOLS**ORDER)


def gram_costs(counts: np.ndarray) -> np.ndarray:
    """Cost (negative log probability) of each letter after three others, mixed
    with the estimates from shorter contexts."""
    table = counts.reshape((SYMBOLS,) * ORDER).astype(float)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for drop in reversed(range(ORDER)):
        shorter = table.sum(axis=tuple(range(drop)))
        chance = (shorter + 2 * chance) / (shorter.sum(axis=-1, keepdims=True) + 2)
    return -np.log(chance).astype(np.float32)


class Restorer:
    """Viterbi decoder for disguised words; remembers what it has decoded."""

    def __init__(self, costs: np.ndarray, max_known: int = 200_000):
        self.costs, self.codes, self.max_known = costs, letter_codes(), max_known
        self.known: dict[str, str] = {}

    def restore(self, disguised: str) -> str:
        found = self.known.get(disguised)
        if found is None:
            if len(self.known) >= self.max_known:
                self.known.clear()
            found = self.known[disguised] = self._decode(disguised)
        return found

    def _options(self, char: str, before: str) -> list[tuple[int, float]]:
        """Letters that a character may stand for, and code -1 for none."""
        point = ord(char)
        own = int(self.codes[point]) if point < 0x250 else 0
        options = [(own, 0.0)] if own else []
        options += [(ord(c) - 96, SUBSTITUTE_COST) for c in LOOKALIKES.get(char, "")]
        if char == before:
            options.append((-1, REPEAT_COST))
        if char in SEPARATORS or not options:
            options.append((-1, SEPARATOR_COST))
        return options

    def _decode(self, disguised: str) -> str:
        paths: dict[tuple[int, int, int], tuple[float, str]] = {(0, 0, 0): (0.0, "")}
        before = ""
        for char in disguised.lower():
            after: dict[tuple[int, int, int], tuple[float, str]] = {}
            for context, (cost, letters) in paths.items():
                for code, extra in self._options(char, before):
                    if code < 0:
                        state, total, longer = context, cost + extra, letters
                    else:
                        state, longer = (*context[1:], code), letters + chr(96 + code)
                        total = cost + extra + float(self.costs[(*context, code)])
                    if state not in after or total < after[state][0]:
                        after[state] = total, longer
            paths, before = after, char
        return min((cost + float(self.costs[(*context, 0)]), letters) for context, (cost, letters) in paths.items())[1]


def plain_features(text: str) -> set[str]:
    """The distinct words of a text in lower case, and stems of the longer ones."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM_LETTERS] + "-" for w in words if len(w) > STEM_LETTERS + 1}


@dataclass(frozen=True)
class ToxicityModel:
    """Costs of the letter model, log odds of lexicon words, and the curve."""

    costs: np.ndarray
    lexicon: dict[str, float]
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)


def evidence(text: str, lexicon: dict[str, float], looks: dict[bytes, set[str]], restorer: Restorer) -> tuple[float, float]:
    """Summed log odds of the lexicon words in a text, restored ones included,
    and how many there are, both damped."""
    features = plain_features(text)
    for match in DISGUISED.finditer(text):
        features |= plain_features(restorer.restore(match[0]))
    words, shapes = text.split(), outlines(text).split()
    # Outlines of lexicon words that the text doesn't hold as they are.
    hidden = {o for o in looks.keys() & set(shapes) if looks[o].isdisjoint(features)}
    if hidden:
        # Words of marks alone have no outline; then each word is looked at by itself.
        shaped = zip(words, shapes, strict=True) if len(words) == len(shapes) else ((w, outlines(w)) for w in set(words))
        for word in {w for w, o in shaped if o in hidden}:
            if not (word.isascii() and word.isalpha()) or DOUBLED.search(word):
                features |= plain_features(restorer.restore(word))
    found = [lexicon[f] for f in features & lexicon.keys()]
    return math.log1p(math.fsum(sorted(found))), math.log1p(len(found))


def fold(id_col: str | Column) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo 4."""
    return F.crc32(F.coalesce((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS


def training_labels(labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, toxic, fold)`` of at most ``max_rows`` labelled documents
    outside the held-out fold, those with the lowest hash of their id."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return known.withColumn("fold", fold("doc_id")).where(F.col("fold") != HELD_OUT_FOLD).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def corpus_statistics(texts: DataFrame) -> DataFrame:
    """Letter runs of all texts, and for labelled ones the words with the number
    of toxic and clean texts that hold them: ``(gram, word, n, toxic)``. Every
    task adds up its own texts first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, grams = letter_codes(), np.zeros(SYMBOLS**ORDER, np.int64)
        every, toxic = Counter(), Counter()

        def words() -> pd.DataFrame:
            return pd.DataFrame({"gram": -1, "word": list(every), "n": list(every.values()), "toxic": [toxic[w] for w in every]}, dtype=object)

        for batch in batches:
            for at in range(0, len(batch), 500):
                grams += count_grams(batch["text"].iloc[at : at + 500].tolist(), codes)
            labelled = batch[batch["label"].notna()]
            for text, label in zip(labelled["text"], labelled["label"], strict=True):
                features = plain_features(text)
                every.update(features)
                if label == 1:
                    toxic.update(features)
            if len(every) > 500_000:
                yield words()
                every.clear()
                toxic.clear()
        yield words()
        seen = np.nonzero(grams)[0]
        yield pd.DataFrame({"gram": seen, "word": np.full(len(seen), "", object), "n": grams[seen], "toxic": 0}, dtype=object)

    parts = texts.mapInPandas(count, "gram int, word string, n long, toxic long")
    return parts.groupBy("gram", "word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[1e-2] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return tuple(map(float, weights))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``toxic``). Letter statistics cover every text; without any usable label
    every text scores 0.5 or less."""
    sample = stored(training_labels(labels, max_rows), "toxicity_labels")
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    lexicon_part = F.broadcast(sample.where(F.col("fold") != CURVE_FOLD).select("doc_id", F.col("toxic").cast("double").alias("label")))
    counts = stored(corpus_statistics(texts.join(lexicon_part, "doc_id", "left").select("text", "label")), "toxicity_counts")
    grams = np.zeros(SYMBOLS**ORDER, np.int64)
    seen = counts.where("gram >= 0").select("gram", "n").toPandas()
    grams[seen["gram"].to_numpy(np.int64)] = seen["n"].to_numpy(np.int64)

    sizes = sample.where(F.col("fold") != CURVE_FOLD).agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = lambda n, total: F.log((F.col(n) + 0.2) / F.lit(total + 0.4))
    words = counts.where("gram < 0").withColumn("clean", F.col("n") - F.col("toxic"))
    words = words.withColumn("odds", share("toxic", float(sizes.toxic)) - share("clean", float(sizes.n - sizes.toxic)))
    strong = words.where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("odds") >= MIN_LOG_ODDS))
    lexicon = {r.word: r.odds for r in strong.collect()}

    model = ToxicityModel(gram_costs(grams), lexicon)
    curve_part = F.broadcast(sample.where(F.col("fold") == CURVE_FOLD).select("doc_id", "toxic"))
    known = texts.join(curve_part, "doc_id").select("doc_id", "toxic", text_evidence(docs.sparkSession, "text", model).alias("e"))
    rows = known.select("doc_id", "toxic", "e.*").toPandas().sort_values("doc_id")
    if rows["toxic"].nunique() < 2:
        return model
    return ToxicityModel(model.costs, lexicon, fit_curve(rows[["odds", "words"]].to_numpy(float), rows["toxic"].to_numpy(float)))


def text_evidence(spark: SparkSession, text: str | Column, model: ToxicityModel) -> Column:
    shared = spark.sparkContext.broadcast((model.costs, model.lexicon))

    @F.pandas_udf("odds double, words double")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        costs, lexicon = shared.value
        restorer, looks = Restorer(costs), lexicon_outlines(lexicon)
        for texts in batches:
            yield pd.DataFrame([evidence(t, lexicon, looks, restorer) for t in texts], columns=["odds", "words"], dtype=float)

    return find(text_or_empty(text))


def toxicity_score(spark: SparkSession, text: str | Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic. Null and empty texts get
    that of a text without any lexicon word."""
    base, odds, words = model.curve
    found = text_evidence(spark, text, model)
    return 1 / (1 + F.exp(-(F.lit(base) + odds * found["odds"] + words * found["words"])))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per input row."""
    scored = docs.select("doc_id", (fold("doc_id") == HELD_OUT_FOLD).alias("held_out"), toxicity_score(docs.sparkSession, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, toxicity_score(docs.sparkSession, "text", model)).where(F.col(score) < TOXIC_FROM).drop(score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
