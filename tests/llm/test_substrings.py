"""Repeated strings against a plain search for every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakeforge.llm import substring_dedup


def plain(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        found.append((kept, sum(gone), len(bytes(gone).replace(b"\0", b" ").split())))
    return found


@pytest.mark.parametrize("length", [64, 200])
def test_equals_a_plain_search(spark, length):
    rng = random.Random(length)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(length // 5, length // 2)) for _ in range(6)]
    texts: list[str | None] = [None, "", "short", "ab" * 400, "x" * length, "y" * (length + 1)]
    for i in range(60):
        text = f"{prose(rng.randint(0, 60))} {rng.choice(passages)} {prose(rng.randint(0, 60))} {rng.choice(passages)[rng.randint(0, 30):]}"
        texts += [text] * (1 + (i % 9 == 0))
        if i % 4 == 0:
            at = rng.randrange(len(text))
            texts.append(text[:at] + word() + text[at + 2 :])
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in substring_dedup.drop_repeated_strings(docs, length=length).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, length)


def test_empty_table(spark):
    assert substring_dedup.drop_repeated_strings(spark.createDataFrame([], "text string")).count() == 0
