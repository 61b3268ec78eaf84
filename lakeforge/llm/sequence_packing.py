"""Packing of tokenized documents into as few training sequences as possible.

Texts are encoded and cut into pieces that fit a sequence. The pieces are
dealt evenly over shards, so that each holds the same mix of lengths, and
every shard fills its sequences one after another by best-two-fit: the longest
pieces that still fit go in, then the smallest of them is replaced by two
waiting pieces if these fill the gap better.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer

from lakeforge.llm.token_automaton import read_vocabulary
from lakeforge.operators.keys import consecutive_ids

#: Tokens of a training sequence.
CAPACITY = 2048
#: Pieces packed together. A shard leaves about one sequence unfilled.
SHARD_SIZE = 1 << 16
#: Ends every document.
END_ID = 0
#: Words whose ids a worker remembers before it forgets those it hasn't met since the last time.
KNOWN_WORDS = 450_000
#: New words that are encoded together, parted by a character that has a token of its own.
WORDS_AT_ONCE = 100
PART = "\x01"
#: Characters of the texts whose words are looked up together.
TEXTS_CHARS = 1 << 22


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, for vocabularies that drop white space.

    Such a vocabulary encodes the words between two spaces on their own, so
    each is encoded once, however often it comes.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.part_id = self.encode(PART)[-1]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<i4")

    def learn(self, words: set[str]) -> None:
        if len(self) > KNOWN_WORDS:
            self.earlier = dict(self)
            self.clear()
        new = words - self.keys()
        if self.earlier:
            self.update({word: self.earlier[word] for word in new & self.earlier.keys()})
            new -= self.keys()
        plain = [word for word in new if PART not in word]
        for word in new.difference(plain):
            self[word] = self.encode(word).tobytes()
        for i in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[i : i + WORDS_AT_ONCE]
            ids = self.encode(f" {PART} ".join(some))
            start, held = 0, ids.tobytes()
            for word, end in zip(some, [*np.flatnonzero(ids == self.part_id).tolist(), len(ids)], strict=True):
                self[word] = held[4 * start : 4 * end]
                start = end + 1

    def of(self, texts: list[str]) -> list[bytes]:
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        met = split.flatten().dictionary_encode()
        words = met.dictionary.to_pylist()
        self.learn(set(words))
        ids, places = list(map(self.__getitem__, words)), met.indices.to_numpy()
        borders = split.offsets.to_numpy() - split.offsets[0].as_py()
        return [b"".join(map(ids.__getitem__, places[a:b].tolist())) for a, b in pairwise(borders)]


def groups_of_texts(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in groups of about ``TEXTS_CHARS``, null ones empty."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= TEXTS_CHARS:
            yield group
            group, chars = [], 0
    yield group


@functools.lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One for all tasks of a Python worker."""
    return WordIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``.

    ``vocabulary`` is the path of a file that drops white space. Each
    document's ids end with ``END_ID``; only longer documents than
    ``capacity`` are cut, into pieces of that length and a rest. ``ids`` holds
    little-endian unsigned 32-bit numbers. A null text counts as empty and
    gives one piece with the end alone. The other columns stay beside each
    piece, but for ``text`` and any that have one of the four names.
    """
    content, end = read_vocabulary(vocabulary), np.array([END_ID], dtype="<i4").tobytes()

    def encoded(texts: pd.Series) -> pd.Series:
        words = word_ids(content)
        return pd.Series([ids + end for group in groups_of_texts(texts) for ids in words.of(group)], dtype=object)

    size = 4 * capacity
    whole = F.pandas_udf(encoded, "binary")(F.col(text)).alias("_ids")
    made = ("piece", "start", "length", "ids")
    others = [c for c in docs.columns if c not in (text, *made)]
    cut = F.expr(f"""transform(sequence(0, (octet_length(_ids) - 1) div {size}), i -> named_struct(
        'piece', i, 'start', i * {capacity}L, 'ids', substring(_ids, i * {size} + 1, {size})))""")
    pieces = docs.select(*others, whole).select(*others, F.inline(cut))
    return pieces.select(*others, "piece", "start", F.expr("octet_length(ids) div 4").alias("length"), "ids")


class Waiting:
    """Pieces not packed yet, by length.

    Bit n of ``lengths`` is set if one of length n waits, and bit capacity - n
    of ``mirrored``, so a shift lays all partners of a sum over each other.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity, self.lengths, self.mirrored = capacity, 0, 0
        self.pieces: dict[int, list[int]] = {}
        for piece, length in enumerate(lengths.tolist()):
            self.put(length, piece)

    def put(self, length: int, piece: int) -> None:
        self.pieces.setdefault(length, []).append(piece)
        self.lengths |= 1 << length
        self.mirrored |= 1 << (self.capacity - length)

    def take(self, length: int) -> tuple[int, int]:
        held = self.pieces[length]
        piece = held.pop()
        if not held:
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        return length, piece

    def longest(self, most: int) -> int:
        """The greatest waiting length up to ``most``, or 0."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1)

    def two(self, least: int, most: int) -> tuple[int, int] | None:
        """Two waiting lengths with the greatest sum from ``least`` to ``most``."""
        for total in range(most, least - 1, -1):
            partners = self.lengths & (self.mirrored >> (self.capacity - total))
            half = total // 2
            if total % 2 == 0 and partners >> half & 1 and len(self.pieces[half]) < 2:
                partners ^= 1 << half
            if partners:
                longer = partners.bit_length() - 1
                return longer, total - longer
        return None


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    waiting = Waiting(lengths, capacity)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    number = 0
    while waiting.lengths:
        packed, gap = [], capacity
        while length := waiting.longest(gap):
            packed.append(waiting.take(length))
            gap -= length
        if gap and len(packed) > 1:
            smallest = packed[-1][0]
            better = waiting.two(smallest + 1, smallest + gap)
            if better:
                waiting.put(*packed.pop())
                packed += map(waiting.take, better)
        at = 0
        for length, piece in packed:
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Pieces of one sequence stand side by side from offset 0 on, without gaps.
    Rows are packed as they are, repeated ones too; columns already named so
    are replaced, and an empty table stays empty. Rows with another length or
    none raise ``ValueError``.
    """
    placed = consecutive_ids(pieces.drop("sequence_id", "offset"), "_place")
    shards = -(-placed.count() // shard_size) or 1

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_place")
        if not rows["length"].between(1, capacity).all():
            raise ValueError(f"a piece has from 1 to {capacity} tokens")
        sequence, offset = best_two_fit(rows["length"].to_numpy(dtype=np.int64), capacity)
        return rows.assign(sequence_id=sequence * shards + rows["_place"].iloc[0] % shards, offset=offset)

    schema = T.StructType([*placed.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return placed.groupBy(F.col("_place") % shards).applyInPandas(packed, schema).drop("_place")


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The ``ids`` of each sequence, its pieces joined in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces, F.lit(b""), lambda before, piece: F.concat(before, piece["ids"])).alias("ids")
    )


def run_packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every piece of all documents in sequences of ``CAPACITY`` tokens, with a checksum of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs, vocabulary).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
