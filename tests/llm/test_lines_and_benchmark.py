"""Line templates and benchmark items on rows built here."""

from __future__ import annotations

import random

import numpy as np

from lakeforge.llm import decontamination, line_dedup

SCHEMA = "doc_id long, text string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(1)
    own = [[words(rng, 12) for _ in range(4)] for _ in range(40)]
    rows = [(i, "\n".join([f"Page {i} of 40, printed 2020-01-{i:02}", *lines, "", "All rights reserved."])) for i, lines in enumerate(own)]
    copied = "\n".join(words(rng, 12) for _ in range(5))
    rows += [(100 + i, copied) for i in range(30)]
    # Near copies: each has one line of its own.
    near = [words(rng, 12) for _ in range(6)]
    rows += [(200 + i, "\n".join([*near[: i % 6], words(rng, 9), *near[i % 6 + 1 :]])) for i in range(30)]
    rows += [(300, None), (301, ""), (302, "All rights reserved."), (302, "All rights reserved."), (None, "x\n\n")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' n_dropped_lines", "'mine' document")
    found = line_dedup.drop_recurring_lines(docs).collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r.text for r in found}
    for i, lines in enumerate(own):
        assert texts[i] == "\n".join([*lines, ""])
    assert all(texts[100 + i] == copied for i in range(30))
    assert all(texts[i] == t for i, t in rows if i and 200 <= i < 302)
    assert texts[302] == "" and texts[None] == "x\n\n" and {r.document for r in found} == {"mine"}
    assert {r.n_dropped_lines for r in found if r.doc_id in range(40)} == {2}
    assert line_dedup.drop_recurring_lines(docs.limit(0)).count() == 0


def test_all_lines_of_a_shared_passage_go(spark):
    rng = random.Random(3)
    licence = [words(rng, 8) for _ in range(3)]
    own = ["\n".join(words(rng, 12) for _ in range(1 + i % 4)) for i in range(200)]
    docs = spark.createDataFrame([(i, "\n".join([text, *licence])) for i, text in enumerate(own)], SCHEMA)
    assert {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()} == dict(enumerate(own))


def test_copies_do_not_keep_a_line_that_recurs_elsewhere(spark):
    rng = random.Random(4)
    licence, base = words(rng, 8), [words(rng, 12) for _ in range(20)]
    texts = ["\n".join(words(rng, 12) for _ in range(3)) for _ in range(40)]
    # Near copies with up to three lines of their own.
    for _ in range(400):
        copy = list(base)
        for _ in range(rng.randint(1, 3)):
            copy[rng.randrange(20)] = words(rng, 12)
        texts.append("\n".join(copy))
    docs = spark.createDataFrame([(i, f"{text}\n{licence}") for i, text in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()} == dict(enumerate(texts))


def test_copies_with_added_words_stay(spark):
    rng = random.Random(7)
    base = [words(rng, 40).split() for _ in range(6)]
    rows = []
    for i in range(40):
        copy = [list(line) for line in base]
        for line in rng.sample(copy, 4):
            line.insert(rng.randrange(10, 40), words(rng, 1))
        rows.append((i, "\n".join(" ".join(line) for line in copy)))
    assert {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == dict(rows)


def plain_distance(item: bytes, text: bytes) -> int:
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(before + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_items_are_found_as_by_plain_distances(spark):
    rng = random.Random(2)
    items = [words(rng, n) for n in (4, 9, 15, 30)]
    rows = []
    for i in range(120):
        item, edits = list(items[i % 4]), rng.randint(0, len(items[i % 4]) // 7)
        for _ in range(edits):
            at = rng.randrange(len(item))
            item[at : at + rng.randint(0, 1)] = rng.choices("xyz ", k=rng.randint(0, 1))
        rows.append((i, f"{words(rng, rng.randint(0, 9))} {''.join(item)}, {words(rng, 5)}"))
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (8, "short"), (7, items[0])], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(rows, SCHEMA), benchmark)
    index = decontamination.Index(list(range(4)), items, decontamination.EDIT_SHARE)
    flat = lambda t: decontamination.normalise(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0].tobytes()
    hits = 0
    for r in found.collect():
        expected = {i: d for i, item in enumerate(index.items) if (d := plain_distance(item.text.tobytes(), flat(r.text))) <= item.edits}
        assert {m.item_id: m.edits for m in r.benchmark_items} == expected
        hits += len(expected)
    assert 40 < hits < 120


def test_start_case_and_odd_texts(spark):
    item = "What is the capital of the made-up land of Frobnia, and who built it?"
    rows = [(1, "é intro. " + item), (2, item.upper()), (3, None), (4, ""), (None, item), (1, "é intro. " + item), (5, "x " * 300_000 + item)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 benchmark_items")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = sorted((r.doc_id or 0, [(m.item_id, m.edits, m.start) for m in r.benchmark_items]) for r in decontamination.find_items(docs, benchmark).collect())
    assert found == [(0, [(7, 0, 0)]), (1, [(7, 0, 10)]), (1, [(7, 0, 10)]), (2, [(7, 0, 0)]), (3, []), (4, []), (5, [(7, 0, 600_000)])]
    assert not any(r.benchmark_items for r in decontamination.find_items(docs, benchmark.limit(0)).collect())
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0
