"""Token counts of whole texts by a compiled tokenizer.

The vocabulary becomes a deterministic transducer whose transitions carry the
change in the number of tokens (``token_automaton``). A text is read in
chunks. A chunk's state map says what it does to any state it is entered in:
words break wherever white space follows other text, so only the text before
the first such place depends on what came before. Maps compose associatively,
and a scan over neighbouring pairs joins the chunks in any grouping.
"""

from __future__ import annotations

import functools
import os
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm.token_automaton import WORD_PATTERN, TokenAutomaton, compiled, read_vocabulary

#: Characters of text behind each state map.
CHUNK_CHARS = 1 << 16
#: Texts over this many tokens are flagged.
TOKEN_LIMIT = 1024
#: Words whose counts a worker remembers before it starts anew.
KNOWN_WORDS = 400_000

FIRST_BREAK = regex.compile(r"\S(?=\s)")
LAST_BREAK = regex.compile(r"(?r)\S(?=\s)")


class StateMap(NamedTuple):
    """What a chunk does to the state it is entered in.

    ``head`` ends the word under way, ``tokens`` follow whatever came before,
    and ``tail`` is left under way. Without a break inside, all is ``head``
    and ``tail`` is None.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class WordCounts(dict):
    """Token counts of words, compiled when first asked for."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = count = self.automaton.count_word(word.encode())
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, WORD_PATTERN.findall(text)))


@functools.lru_cache(maxsize=1)
def word_counts(vocabulary: str) -> WordCounts:
    """One for all tasks of a Python worker."""
    return WordCounts(compiled(vocabulary))


def state_map(chunk: str, words: WordCounts) -> StateMap:
    first = FIRST_BREAK.search(chunk)
    if first is None:
        return StateMap(chunk)
    last = LAST_BREAK.search(chunk)
    return StateMap(chunk[: first.end()], words.of(chunk[first.end() : last.end()]), chunk[last.end() :])


def compose(a: StateMap, b: StateMap, words: WordCounts) -> StateMap:
    """The map of two chunks read one after the other."""
    if a.tail is None and b.tail is None:
        return state_map(a.head + b.head, words)
    if a.tail is None:
        return StateMap(a.head + b.head, b.tokens, b.tail)
    if b.tail is None:
        return StateMap(a.head, a.tokens, a.tail + b.head)
    return StateMap(a.head, a.tokens + words.of(a.tail + b.head) + b.tokens, b.tail)


def count_text(text: str, words: WordCounts, chunk_chars: int = CHUNK_CHARS) -> int:
    """Tokens of one text; the vocabulary's special strings count one each."""
    special = words.automaton.special_pattern
    if special is not None and any(name in text for name in words.automaton.specials):
        parts = special.split(text)
        return len(parts) // 2 + sum(count_text(part, words, chunk_chars) for part in parts[::2])
    if len(text) <= chunk_chars:
        return words.of(text)
    maps = [state_map(text[i : i + chunk_chars], words) for i in range(0, len(text), chunk_chars)]
    while len(maps) > 1:
        pairs = zip(maps[::2], maps[1::2], strict=False)
        maps = [compose(a, b, words) for a, b in pairs] + maps[len(maps) & ~1 :]
    whole = maps[0]
    return words.of(whole.head) + whole.tokens + words.of(whole.tail or "")


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text as a long column.

    ``vocabulary`` is the path of a byte-level BPE file. A null text counts as
    empty and has 0 tokens; a column already named ``into`` is replaced.
    Repeated rows are counted each on its own, an empty table stays empty.
    """
    content = read_vocabulary(vocabulary)

    def counts(texts: pd.Series) -> pd.Series:
        words = word_counts(content)
        return pd.Series([count_text(t, words) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(into, F.pandas_udf(counts, "long")(F.col(text)))


def run_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over the limit."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
