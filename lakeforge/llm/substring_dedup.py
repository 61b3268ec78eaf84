"""Removes every byte covered by a long string that also starts elsewhere.

All strings of ``length`` bytes are put into buckets, as a suffix array would
sort them, without storing them all. A string is filed under one of its
q-grams, the one with the smallest hash, so equal strings meet in one bucket.
The buckets are refined by what stands at the offsets around that q-gram:

1. The strings that share a q-gram of one text overlap. They are compared
   together, by the stretch that they cover. If it occurs again, so do they
   all. One copy of each stretch goes on, if its bucket holds different ones.
2. Those stretches are cut into cells of strings that start near each other,
   at fixed distances from the q-gram. The bytes that all strings of a cell
   have in common are its bucket, and the same comparison follows.
3. In cells that still share a bucket with different ones, each string gets
   a bucket of its own.

Fingerprints of 128 bits stand for the buckets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeforge.llm import text_arrays
from lakeforge.llm.text_keys import TEXT_KEY, with_text_key
from lakeforge.session import cut_lineage

#: Strings of this many bytes must not occur twice.
LENGTH = 200
#: Bytes of the q-grams that open the buckets; a multiple of 8.
Q = 48

#: Starts of the strings in a cell.
CELL = 32

KEY_TYPES = "_text_a long, _text_b long"
STRETCHES = f"{KEY_TYPES}, bucket long, stretch long, first int, last int, gram int"
CELLS = f"{KEY_TYPES}, bucket long, stretch long, first int, last int, covered binary"
STRINGS = f"{KEY_TYPES}, bucket long, string long, first int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all q-grams, by their eight-byte parts."""
    n = max(len(data) - Q + 1, 0)
    if not n:
        return np.zeros(0, np.uint64)
    parts = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    total = np.zeros(n, np.uint64)
    for k in range(0, Q, 8):
        total = (total + parts[k : k + n]) * np.uint64(text_arrays.BASE)
        total ^= total >> np.uint64(32)
    return text_arrays.mix(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window of ``width``, by doubling."""
    size, least = 1, values
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The strings of each text that share a q-gram: text, bucket (the q-gram's
    hash), stretch (fingerprint of what they cover), first and last start."""
    hashes = gram_hashes(data)
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "bucket", "stretch", "first", "last", "gram")}
    bits = np.uint64(len(data).bit_length())
    place = np.arange(len(hashes), dtype=np.uint64)
    least = sliding_minimum((hashes >> bits << bits) | place, length - Q + 1)
    gram = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    text = np.searchsorted(offsets, starts, "right") - 1
    gram = gram[starts]
    new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])])) if len(starts) else starts
    first, last, text = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else new, text[new]
    covered = text_arrays.fingerprints(text_arrays.running_sums(data), first, last + length)
    places = {"first": first - offsets[text], "last": last - offsets[text], "gram": gram[new] - offsets[text]}
    return {"text": text, "bucket": hashes[gram[new]].view(np.int64), "stretch": covered.view(np.int64)} | places


def cells(data: np.ndarray, first: np.ndarray, last: np.ndarray, gram: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The cells of a text's stretches: bucket, stretch, first and last start."""
    size = last - first + 1
    at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    owner = np.repeat(np.arange(len(size)), size)
    cell = (gram[owner] - at) // CELL
    new = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])]))
    low, high = at[new], at[np.append(new[1:], len(at)) - 1]
    common = gram[owner[new]] - cell[new] * CELL
    sums = text_arrays.running_sums(data)
    return {
        "bucket": text_arrays.fingerprints(sums, common, common - CELL + 1 + length).view(np.int64),
        "stretch": text_arrays.fingerprints(sums, low, high + length).view(np.int64),
        "first": low,
        "last": high,
    }


def refine(rows: DataFrame) -> DataFrame:
    """The stretches that occur again (``again``) and those to look into (``open``).

    The latter are one copy of each stretch whose bucket holds several.
    """
    place, same = F.struct(*TEXT_KEY, "first"), Window.partitionBy("bucket", "stretch")
    bucket = Window.partitionBy("bucket")
    several = F.min("stretch").over(bucket) != F.max("stretch").over(bucket)
    return (
        rows.repartition("bucket")
        .withColumn("again", F.count("*").over(same) > 1)
        .withColumn("open", (F.min(place).over(same) == place) & several)
        .where("again OR open")
    )


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings: text, first and last start of each run.

    ``texts`` has for each document its key, ``text`` and the ``packed`` text.
    """

    def all_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = 0
            for data, offsets in text_arrays.blocks(batch["text"]):
                found = stretches(data, offsets, length)
                keys = batch.iloc[row + found.pop("text")][TEXT_KEY].reset_index(drop=True)
                yield keys.assign(**found)
                row += len(offsets) - 1

    def own_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key_a, key_b, packed, runs in batch[[*TEXT_KEY, "packed", "runs"]].itertuples(index=False):
                whole = zlib.decompress(packed)
                places = (np.array([r[n] for r in runs], dtype=np.int64) for n in ("first", "last", "gram"))
                found = cells(np.frombuffer(whole, dtype=np.uint8), *places, length)
                covered = [whole[a : b + length] for a, b in zip(found["first"], found["last"], strict=True)]
                yield pd.DataFrame({TEXT_KEY[0]: key_a, TEXT_KEY[1]: key_b, **found, "covered": covered})

    def own_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = (batch["last"] - batch["first"] + 1).to_numpy()
            covered = np.cumsum(size + length - 1) - (size + length - 1)
            row, step = np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            sums = text_arrays.running_sums(np.frombuffer(b"".join(batch["covered"]), dtype=np.uint8))
            strings = text_arrays.fingerprints(sums, covered[row] + step, covered[row] + step + length)
            rows = batch.iloc[row][[*TEXT_KEY, "bucket"]].reset_index(drop=True)
            yield rows.assign(string=strings.view(np.int64), first=batch["first"].to_numpy()[row] + step)

    filed = refine(texts.select(*TEXT_KEY, "text").mapInPandas(all_stretches, STRETCHES))
    by_text = cut_lineage(
        filed.groupBy(*TEXT_KEY).agg(
            F.collect_set(F.when(F.col("again"), F.struct("first", "last"))).alias("again"),
            F.collect_set(F.when(F.col("open"), F.struct("first", "last", "gram"))).alias("runs"),
        )
    )
    runs = by_text.where(F.size("runs") > 0).select(*TEXT_KEY, "runs")
    open_texts = texts.select(*TEXT_KEY, "packed").join(runs, TEXT_KEY).dropDuplicates(TEXT_KEY)
    parted = cut_lineage(
        refine(open_texts.mapInPandas(own_cells, CELLS)).withColumn("covered", F.when(F.col("open"), F.col("covered")))
    )
    place, alike = F.struct(*TEXT_KEY, "first"), Window.partitionBy("bucket", "string")
    single = (
        parted.where("open")
        .select(*TEXT_KEY, "bucket", "first", "last", "covered")
        .mapInPandas(own_strings, STRINGS)
        .withColumn("others", F.min(place).over(alike) != F.max(place).over(alike))
        .where("others")
        .select(*TEXT_KEY, "first", F.col("first").alias("last"))
    )
    whole = by_text.select(*TEXT_KEY, F.explode("again").alias("run")).select(*TEXT_KEY, "run.first", "run.last")
    return whole.unionByName(parted.where("again").select(*TEXT_KEY, "first", "last")).unionByName(single)


def pack(text: Column) -> Column:
    """The text compressed, as it travels through shuffles."""

    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(t.encode(), 1) if t is not None else None for t in texts], dtype=object)

    return F.pandas_udf(packed, "binary")(text)


def unpack(packed: Column) -> Column:
    """The text that ``pack`` has compressed."""

    def texts(column: pd.Series) -> pd.Series:
        return pd.Series([zlib.decompress(p).decode() if p is not None else None for p in column], dtype=object)

    return F.pandas_udf(texts, "string")(packed)


def drop_repeated_strings(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``kept`` (the bytes left of each text), ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another; all copies go, judged on the
    texts as they come. ``n_spans`` counts the runs of removed bytes. Null
    and empty texts keep no bytes and lose none. Repeated rows are copies of
    each other. Columns already named so are replaced.
    """
    keyed = with_text_key(docs, text)
    long = keyed.where(F.octet_length(text) >= length)
    texts = long.select(*TEXT_KEY, F.col(text).alias("text"), pack(F.col(text)).alias("packed"))
    ranges = repeated_ranges(texts, length).groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))

    def remaining(column: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for packed, runs in zip(column, ranges, strict=True):
            data = np.frombuffer(zlib.decompress(packed) if packed is not None else b"", dtype=np.uint8)
            if runs is None or not len(runs):
                rows.append((data.tobytes(), 0, 0))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, [r["first"] for r in runs], 1)
            np.add.at(change, [r["last"] + length for r in runs], -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((data[~gone].tobytes(), int(gone.sum()), spans))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    left = F.pandas_udf(remaining, "struct<kept:binary,n_removed:long,n_spans:long>")("_packed", "_ranges")
    return (
        keyed.withColumn("_packed", pack(F.col(text)))
        .drop(text)
        .join(ranges, TEXT_KEY, "left")
        .withColumn("_left", left)
        .withColumns({n: F.col("_left")[n] for n in ("kept", "n_removed", "n_spans")})
        .withColumn(text, unpack(F.col("_packed")))
        .select(*docs.drop("kept", "n_removed", "n_spans").columns, "kept", "n_removed", "n_spans")
    )


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings take out of every document, and a digest of the rest."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", size, "text")
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
