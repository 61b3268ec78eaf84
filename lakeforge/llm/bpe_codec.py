"""BPE encoding to token ids and decoding back to text.

The merges are compiled into a deterministic automaton (``token_automaton``).
Text is split into words, each word is encoded by the automaton's table, and
decoding emits the bytes that label the arcs of the ids.
"""

from __future__ import annotations

import functools
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeforge.llm.token_automaton import WORD_PATTERN, TokenAutomaton, compiled, read_vocabulary

#: Words whose ids a worker remembers before it forgets those it hasn't met since the last time.
KNOWN_WORDS = 200_000
#: Texts whose ids a task holds at a time.
ROWS_AT_ONCE = 256


class TextEncoder(dict):
    """Encodes texts word by word; the ids of a word are kept as 32-bit numbers."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(word)
        if ids is None:
            ids = array("i", self.automaton.encode_word(word.encode())).tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        """Ids of a text; the vocabulary's special strings become their own ids."""
        specials, special = self.automaton.specials, self.automaton.special_pattern
        parts = special.split(text) if special and any(s in text for s in specials) else [text]
        return np.frombuffer(b"".join(
            np.int32(specials[part]).tobytes() if i % 2 else b"".join(map(self.__getitem__, WORD_PATTERN.findall(part)))
            for i, part in enumerate(parts)
        ), dtype=np.int32)


@functools.lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """One for all tasks of a Python worker."""
    return TextEncoder(compiled(vocabulary))


def text_of(ids: np.ndarray, automaton: TokenAutomaton) -> str:
    """The bytes that label the ids' arcs, as text."""
    return b"".join(map(automaton.token_bytes.__getitem__, ids.tolist())).decode(errors="replace")


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column.

    ``vocabulary`` is the path of a byte-level BPE file. A null text counts as
    empty and gets an empty array; a column already named ``into`` is
    replaced. Repeated rows are encoded alike, an empty table stays empty.
    """
    content = read_vocabulary(vocabulary)

    def ids(texts: pd.Series) -> pd.Series:
        encoder = text_encoder(content)
        return pd.Series([encoder.of(t or "") for t in texts], dtype=object)

    return docs.withColumn(into, F.pandas_udf(ids, "array<int>")(F.col(text)))


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """Add the text that the ids stand for, special tokens included.

    Bytes that are no whole characters become U+FFFD. Null or no ids give an
    empty text; an id outside the vocabulary raises ``KeyError``.
    """
    content = read_vocabulary(vocabulary)

    def texts(arrays: pd.Series) -> pd.Series:
        return pd.Series([text_of(a, compiled(content)) if a is not None else "" for a in arrays], dtype=object)

    return docs.withColumn(into, F.pandas_udf(texts, "string")(F.col(ids)))


def with_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``token_ids`` in place of each text, ``n_tokens``, and digests of the ids and of the text decoded from them.

    Each text is encoded once, and the decoded text stays in the task. Nulls
    count as empty; other columns stay, but for any that have one of the four
    names. A task holds the ids of ``ROWS_AT_ONCE`` texts.
    """
    content = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made = T.StructType.fromDDL("token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    others = [c for c in docs.columns if c not in ("text", *made.fieldNames())]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(content)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encoder.of(text or "") for text in part.column("text").to_pylist()]
                borders = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    *map(part.column, others),
                    pa.ListArray.from_arrays(borders, np.concatenate(ids)),
                    pa.array(np.diff(borders), pa.int64()),
                    pa.array([sha256(",".join(map(str, i.tolist()))) for i in ids]),
                    pa.array([sha256(text_of(i, encoder.automaton)) for i in ids]),
                ], names=[*others, *made.fieldNames()])

    rows = docs.select(*others, "text")
    return rows.mapInArrow(encoded, T.StructType([*rows.drop("text").schema, *made]))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_digests(docs, vocabulary).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
