"""Benchmark decontamination: finds benchmark items in texts despite small edits.

An item of m characters that stands in a text with at most k edits shares at
least m + 1 - q * (k + 1) of its q-grams with it, all on diagonals (place in
the text less place in the item) at most k apart. So shared q-grams are
counted in overlapping bands of diagonals; bands that reach the bound are kept
and verified by alignment within the band.

Texts and items are compared in lower case (A-Z), with runs of other ASCII
characters than letters and digits as one space, byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeforge.llm import text_arrays

#: Edits allowed per character of an item.
EDIT_SHARE = 0.1
#: Length of the q-grams; eight bytes are one 64-bit number.
Q = 8
#: Benchmark text that goes to the executors at once. A larger benchmark takes more passes over the texts.
BLOCK_BYTES = 8 << 20

#: What each byte is compared as.
COMPARED = bytes(32 if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256))
MATCHES = "array<struct<item_id:long,start:int,edits:int>>"
SPREAD = np.uint64(0x9E3779B97F4A7C15)
COUNT_SLOTS = 1 << 20
#: Alignments done together, which bounds their memory.
ALIGNED_AT_ONCE = 512
SLOT_BITS = np.uint64(64 - 22)


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The compared bytes, their offsets by text, and the place each had before."""
    data = np.frombuffer(data.tobytes().translate(COMPARED), dtype=np.uint8)
    gap = data == 32
    again = gap.copy()
    again[1:] &= gap[:-1]
    again[offsets[(offsets < len(data))]] = False
    places = np.flatnonzero(~again)
    return data[places], np.searchsorted(places, offsets, "left"), places


def grams(data: np.ndarray) -> np.ndarray:
    """All windows of ``Q`` bytes as numbers."""
    n = max(len(data) - Q + 1, 0)
    return np.ndarray((n,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)) if n else np.zeros(0, np.uint64)


class Item(NamedTuple):
    item_id: int
    text: np.ndarray
    edits: int
    shared: int


class Index:
    """Where the items' q-grams stand, and the bounds that the lemma gives."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float):
        self.items: list[Item] = []
        for item_id, text in zip(ids, texts, strict=True):
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            data = normalise(raw, np.array([0, len(raw)]))[0]
            data = np.frombuffer(data.tobytes().strip(), dtype=np.uint8)
            if len(data) >= Q:
                edits = min(int(edit_share * len(data)), len(data) // Q - 1)
                self.items.append(Item(item_id, data, edits, len(data) + 1 - Q * (edits + 1)))
        codes = [grams(item.text) for item in self.items] or [np.zeros(0, np.uint64)]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(self.items)), [len(c) for c in codes][: len(self.items)])[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes])[order]
        self.codes, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << 22, dtype=bool)
        self.slots[(self.codes * SPREAD) >> SLOT_BITS] = True
        self.edits = np.array([i.edits for i in self.items], dtype=np.int64)
        self.shared = np.array([i.shared for i in self.items], dtype=np.int64)
        # Some window of this length within any match has at least so many of the q-grams.
        spans = np.array([len(i.text) + i.edits for i in self.items], dtype=np.int64)
        self.reach = int(spans.max(initial=0))
        self.window = int(spans.min()) if len(spans) else 1
        self.dense = int((-(-self.shared // -(-spans // self.window))).min()) if len(spans) else 1

    def shared_grams(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the texts of q-grams that items have, near enough to others, and which."""
        codes = grams(data)
        places = np.flatnonzero(self.slots[((codes * SPREAD) >> SLOT_BITS).view(np.int64)])
        found = np.minimum(np.searchsorted(self.codes, codes[places]), len(self.codes) - 1)
        text = np.searchsorted(offsets, places, "right")
        real = (self.codes[found] == codes[places]) & (places + Q <= offsets[np.minimum(text, len(offsets) - 1)])
        places, found = places[real], found[real]
        within = np.searchsorted(places, places + self.window) - np.arange(len(places))
        starts = places[within >= self.dense]
        near = np.searchsorted(starts, places + self.reach, "right") > np.searchsorted(starts, places - self.reach - self.window)
        return places[near], found[near]

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """For each text the items in it: id, where it begins, edits."""
        results: list[list[tuple[int, int, int]]] = [[] for _ in offsets[1:]]
        data, offsets, before = normalise(data, offsets)
        if not self.items or len(data) < Q:
            return results
        places, found = self.shared_grams(data, offsets)
        times = self.times[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        text = np.repeat(np.searchsorted(offsets, places, "right") - 1, times)
        diagonal = np.repeat(places, times) - self.place[entry]
        # Items that share too few q-grams with a whole text are out; slots in common only add to the counts.
        slot = (text * len(self.items) + item) & (COUNT_SLOTS - 1)
        enough = np.bincount(slot, minlength=COUNT_SLOTS)[slot] >= self.shared[item]
        text, item, diagonal = text[enough], item[enough], diagonal[enough]
        half = self.edits[item] + 1
        bands = []
        for shift in (0, 1):
            band = (diagonal + shift * half) // (2 * half)
            order = np.lexsort((band, item, text))
            t, i, b = text[order], item[order], band[order]
            new = np.flatnonzero(np.concatenate([[True], (t[1:] != t[:-1]) | (i[1:] != i[:-1]) | (b[1:] != b[:-1])])[: len(t)])
            new = new[np.diff(np.append(new, len(t))) >= self.shared[i[new]]]
            bands.append(np.stack([t[new], i[new], (2 * b[new] - shift) * (self.edits[i[new]] + 1)]))
        t, i, low = np.concatenate(bands, axis=1)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for k in range(0, len(t), ALIGNED_AT_ONCE):
            part = slice(k, k + ALIGNED_AT_ONCE)
            own = [self.items[j] for j in i[part]]
            edits, start = align(own, data, offsets[t[part]], offsets[t[part] + 1], low[part])
            for key, found_at, most in zip(zip(t[part].tolist(), i[part].tolist(), strict=True), zip(edits.tolist(), start.tolist(), strict=True), own, strict=True):
                if found_at[0] <= most.edits:
                    best[key] = min(best.get(key, found_at), found_at)
        first = np.searchsorted(before, before[offsets[:-1].clip(max=len(before) - 1)])
        for (t, i), (edits, start) in sorted(best.items()):
            results[t].append((self.items[i].item_id, int(before[start] - before[first[t]]), edits))
        return results


def align(items: list[Item], data: np.ndarray, begin: np.ndarray, end: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each item into a stretch of its text, data[begin:end],
    within the band of diagonals from ``low`` on, and about where that begins.

    All are aligned together, a letter of every item at a time. An item is done
    once all its ways take more edits than it may have, as no way gets shorter.
    """
    length, most = np.array([len(i.text) for i in items]), np.array([i.edits for i in items])
    width = 2 * (most + 1)
    step, far = np.arange(width.max()), int(length.max() + width.max())
    letters = np.full((len(items), length.max()), -2, dtype=np.int16)
    for row, item in zip(letters, items, strict=True):
        row[: len(item.text)] = item.text
    places = low[:, None] + np.arange(length.max() + width.max())
    inside = (places >= begin[:, None]) & (places < end[:, None])
    text = np.where(inside, data[places.clip(0, len(data) - 1)], -1).astype(np.int16)
    wall = np.where(step < width[:, None], 0, far).astype(np.int32)
    diagonals = low[:, None] + step
    at = np.where((diagonals >= begin[:, None]) & (diagonals <= end[:, None]), wall, far).astype(np.int32)
    step = step.astype(np.int32)

    edits, start = np.full(len(items), far), begin.copy()
    active = np.arange(len(items))
    for k in range(length.max()):
        moved = at + (text[:, k : k + len(step)] != letters[:, k, None])
        np.minimum(moved[:, :-1], at[:, 1:] + 1, out=moved[:, :-1])
        at = np.maximum(np.minimum.accumulate(moved - step, axis=1) + step, wall)
        ended = length[active] == k + 1
        if ended.any():
            best = at[ended].argmin(axis=1)
            own = active[ended]
            edits[own] = at[ended].min(axis=1)
            start[own] = np.clip(low[own] + best, begin[own], np.maximum(end[own] - 1, begin[own]))
        if ended.any() or k % 8 == 7:
            on = ~ended & (at.min(axis=1) <= most[active])
            active, at, text, letters, wall = active[on], at[on], text[on], letters[on], wall[on]
            if not len(active):
                break
    return edits, start


def matcher(index: Index) -> Callable[[Column], Column]:
    """The column function that looks for the index's items."""

    def matches(texts: pd.Series) -> pd.Series:
        lists = [m for block in text_arrays.blocks(texts) for m in index.matches(*block)]
        return pd.Series([[dict(zip(("item_id", "start", "edits"), m, strict=True)) for m in own] for own in lists], dtype=object)

    return F.pandas_udf(matches, MATCHES)


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """Add ``benchmark_items``: the items that stand in each text.

    An entry has the item's id, the byte where it begins and its edits.
    ``benchmark`` has ``item_id`` and ``text``; null texts and items of fewer
    than ``Q`` characters stand in nothing, and short items allow fewer edits.
    Null and empty texts have no items. Repeated rows get equal results, and
    a column already named ``benchmark_items`` is replaced.
    """
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // BLOCK_BYTES
    found = docs.withColumn("benchmark_items", F.array().cast(MATCHES))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        matches = matcher(Index([r.item_id for r in rows], [r.text for r in rows], edit_share))
        found = found.withColumn("benchmark_items", F.concat("benchmark_items", matches(F.col(text))))
    return found


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, a row for each document and item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("benchmark_items").alias("match")).select("doc_id", "match.*")
