"""Token counts of whole texts by a compiled finite-state transducer.

A byte-level BPE tokenizer is turned into a deterministic transducer over
characters. Its transitions carry how many tokens the text read so far has
gained, so counting needs no token ids. States and transitions are compiled
when first needed and shared by all texts of a task.

**States.** Within one match of the split pattern, the encoding of a prefix
follows from the last token of each shorter prefix: the last token is the
suffix that forms a stable pair with the token before it. Only prefixes that
start within the longest suffix which can still grow into a vocabulary token
matter later, so a state keeps just those.

**Chunks.** Long texts are cut into chunks that are counted on their own. White
space after another character sends every state to the same one, so what a
chunk does to any state coming in is: finish its ``head`` (up to the first such
place), add ``inner`` tokens, and leave the state that its ``tail`` reaches.
These maps are composed in text order to the count of the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import read_bytes, text_or_empty, tokenizer_file
from txmon.sources.tables import read_table, stored

MODEL_FILE = "byte_bpe_50k.json"
CHUNK_CHARS = 32_768
TOKEN_LIMIT = 1_024
#: A task's transducer starts afresh beyond this many transitions, which bounds its memory.
MAX_TRANSITIONS = 500_000
MAX_STRETCHES = 500_000

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
STRETCH = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
LAST_STRETCH = re.compile(f"[^{WHITE_SPACE}]*[{WHITE_SPACE}]*")
MEETING = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")

LETTER, NUMBER, SPACE, OTHER = "letter", "number", "space", "other"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in the model file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


#: A word state: the bytes that may still join a later token, and for each place
#: among them the token before it (NO_TOKEN at the start of the word) and how many
#: more tokens end there than at the end of the word (often a negative number).
NO_TOKEN = -1
EMPTY_WORD = (b"", ((NO_TOKEN, 0),))


class Merges:
    """Merge rules of a byte-level BPE model. Tokens are numbered in the order
    in which merging can make them: the 256 bytes, then one for each rule."""

    def __init__(self, model: dict):
        letters = byte_letters()
        self.tokens = {bytes([b]): b for b in range(256)}
        self.left, self.right, self.pairs = list(range(256)), list(range(256)), {}
        for pair in model["merges"]:
            left, right = (bytes(map(letters.get, part)) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            number = len(self.left)
            self.left.append(self.tokens[left])
            self.right.append(self.tokens[right])
            self.pairs[self.tokens[left], self.tokens[right]] = number
            self.tokens.setdefault(left + right, number)
        self.beginnings = {t[:i] for t in self.tokens for i in range(len(t))}
        self.endings: dict[tuple[bytes, int], tuple] = {}

    def stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart. Undoes the merges that
        built them, latest first; they would have joined if a rule for the two
        parts at the boundary comes before the merge that was just undone."""
        until = len(self.left)
        while True:
            if self.pairs.get((left, right), until) < until:
                return False
            if left > right:
                if left < 256:
                    return True
                until, left = left, self.right[left]
            else:
                if right < 256:
                    return True
                until, right = right + 1, self.left[right]

    def ending(self, open_bytes: bytes, byte: int) -> tuple:
        """What one more byte makes possible: the tokens that can end there with
        their starts, longest first, the first place that stays open, and the
        bytes from there on."""
        found = self.endings.get((open_bytes, byte))
        if found is None:
            longer = open_bytes + bytes([byte])
            ends = tuple((i, self.tokens[longer[i:]]) for i in range(len(longer)) if longer[i:] in self.tokens)
            keep = next(i for i in range(len(longer) + 1) if longer[i:] in self.beginnings)
            found = self.endings[open_bytes, byte] = ends, keep, longer[keep:]
        return found

    def grow(self, word: tuple, byte: int) -> tuple[tuple, int]:
        """The word state after one more byte, and the tokens gained."""
        open_bytes, places = word
        ends, keep, still_open = self.ending(open_bytes, byte)
        for start, token in ends:
            last, more = places[start]
            if last == NO_TOKEN or self.stable(last, token):
                break
        gained = more + 1
        kept = places[keep:]
        if gained:
            kept = tuple([(t, n - gained) for t, n in kept])
        return (still_open, (*kept, (token, 0))), gained


class State(dict):
    """Transducer state: maps a character to the next state and tokens gained."""

    __slots__ = ("compiler", "key", "final")

    def __missing__(self, char: str):
        step = self[char] = self.compiler.step(self.key, char)
        self.compiler.transitions += 1
        return step


class Stretches(dict):
    """Transitions over whole stretches: white space and what follows it up to
    the next, after which all states meet again."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, stretch: str) -> int:
        count = self[stretch] = self.counter.run(stretch)
        return count


class TokenCounter:
    """Compiles the transducer of one tokenizer file and runs it."""

    def __init__(self, content: bytes):
        import regex

        settings = json.loads(content)
        self.merges = Merges(settings["model"])
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.kinds = [(LETTER, regex.compile(r"\p{L}")), (NUMBER, regex.compile(r"\p{N}")), (SPACE, re.compile(f"[{WHITE_SPACE}]"))]
        self.known_kinds: dict[str, str] = {}
        self.reset()

    def reset(self) -> None:
        self.transitions, self.states, self.stretches = 0, {}, Stretches(self)
        self.start = self.state(("start", EMPTY_WORD, ""))

    def kind(self, char: str) -> str:
        known = self.known_kinds.get(char)
        if known is None:
            known = self.known_kinds[char] = next((name for name, pattern in self.kinds if pattern.match(char)), OTHER)
        return known

    def state(self, key: tuple) -> State:
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = State()
            found.compiler, found.key = self, key
            found.final = self.grow(key[1], key[2])[1]
        return found

    def grow(self, word: tuple, text: str) -> tuple[tuple, int]:
        gained = 0
        for byte in text.encode("utf-8", "replace"):
            word, n = self.merges.grow(word, byte)
            gained += n
        return word, gained

    def step(self, key: tuple, char: str) -> tuple[State, int]:
        """``key``: what is being matched, the word state of its counted part,
        and text read whose place isn't settled yet: the last character of a
        white-space run, or what may become a contraction."""
        mode, word, waiting = key
        kind = self.kind(char)
        if mode == SPACE:
            if kind == SPACE:
                word, gained = self.grow(word, waiting)
                return self.state((SPACE, word, char)), gained
            if waiting == " ":
                word, gained = self.grow(EMPTY_WORD, " " + char)
                return self.state((kind, word, "")), gained
            _, gained = self.grow(EMPTY_WORD, waiting)
            return self.begin(char, kind, gained)
        if mode == "contraction":
            longer = waiting + char
            if longer in CONTRACTIONS:
                return self.state(("start", EMPTY_WORD, "")), self.grow(EMPTY_WORD, longer)[1]
            if any(c.startswith(longer) for c in CONTRACTIONS):
                return self.state(("contraction", EMPTY_WORD, longer)), 0
            if len(waiting) == 1 and kind == OTHER:
                word, gained = self.grow(EMPTY_WORD, longer)
                return self.state((OTHER, word, "")), gained
            gained = self.grow(EMPTY_WORD, "'")[1]
            if len(waiting) == 1:
                return self.begin(char, kind, gained)
            word, more = self.grow(EMPTY_WORD, waiting[1:])
            after, last = self.step((LETTER, word, ""), char)
            return after, gained + more + last
        if mode == kind:
            word, gained = self.grow(word, char)
            return self.state((kind, word, "")), gained
        return self.begin(char, kind, 0)

    def begin(self, char: str, kind: str, gained: int) -> tuple[State, int]:
        """Start a new match of the split pattern at ``char``."""
        if kind == SPACE:
            return self.state((SPACE, EMPTY_WORD, char)), gained
        if char == "'":
            return self.state(("contraction", EMPTY_WORD, char)), gained
        word, more = self.grow(EMPTY_WORD, char)
        return self.state((kind, word, "")), gained + more

    def count(self, text: str) -> int:
        """Tokens of a text that starts and ends at sure token boundaries."""
        if self.transitions > MAX_TRANSITIONS or len(self.stretches) > MAX_STRETCHES:
            self.reset()
        return sum(map(self.stretches.__getitem__, STRETCH.findall(text)))

    def run(self, text: str) -> int:
        """Read one stretch character by character."""
        if self.split_special and self.split_special.search(text):
            parts = self.split_special.split(text)
            return len(parts) - 1 + sum(map(self.run, parts))
        state, total = self.start, 0
        for char in text:
            state, gained = state[char]
            total += gained
        return total + state.final

    def chunk_map(self, text: str) -> tuple[str, int | None, str]:
        """``(head, inner, tail)`` of a chunk; ``inner`` is null, and all text
        in ``head``, when no place in the chunk makes all states meet."""
        first = MEETING.search(text)
        if first is None:
            return text, None, ""
        last = len(text) - len(LAST_STRETCH.match(text[::-1])[0])
        return text[: first.start()], self.count(text[first.start() : last]), text[last:]

    def compose(self, maps: list[tuple[str, int | None, str]]) -> int:
        """Tokens of the text whose chunks have these maps, in order."""
        total, open_text = 0, []
        for head, inner, tail in maps:
            open_text.append(head)
            if inner is not None and inner == inner:
                total += self.count("".join(open_text)) + int(inner)
                open_text = [tail]
        return total + self.count("".join(open_text))


def token_counts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    model_path: str | None = None, chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``: UTF-8 bytes and tokens of each whole
    text, for the model file of a byte-level BPE tokenizer. A string of one of
    its special tokens counts as one token.

    Null and empty texts have no token. The result has one row per input row,
    also where ids are null or repeat. Other columns are ignored."""
    content = docs.sparkSession.sparkContext.broadcast(read_bytes(model_path or tokenizer_file(MODEL_FILE)))
    cut = (
        f"transform(sequence(0, int(greatest(length(text) - 1, 0) / {chunk_chars})),"
        f" i -> struct(i AS number, substring(text, i * {chunk_chars} + 1, {chunk_chars}) AS part))"
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    chunks = rows.select("row", "doc_id", F.explode(F.expr(cut)).alias("chunk"))

    @F.pandas_udf("head string, inner long, tail string")
    def chunk_map(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(content.value)
        for texts in batches:
            maps = pd.DataFrame([counter.chunk_map(t) for t in texts], columns=["head", "inner", "tail"])
            yield maps.astype({"head": object, "inner": "Int64", "tail": object})

    @F.pandas_udf("long")
    def compose(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(content.value)
        for documents in batches:
            yield pd.Series([counter.compose([tuple(m.values()) for m in maps]) for maps in documents], dtype="int64")

    piece = F.struct(
        F.col("chunk.number").alias("number"), F.octet_length("chunk.part").alias("bytes"), chunk_map("chunk.part").alias("map"))
    # Stored, because the row numbers may differ when the rows are read again.
    pieces = stored(chunks.select("row", "doc_id", piece.alias("piece")), "token_count_pieces")
    texts = pieces.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    n_bytes = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["bytes"])
    return texts.select("doc_id", n_bytes.alias("n_bytes"), compose(F.col("pieces.map")).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context
    length of 1,024 tokens."""
    counts = token_counts(read_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
