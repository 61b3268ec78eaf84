"""Pieces against the tokenizers library, and packing against its own rules and the least number of sequences."""

from __future__ import annotations

import os
from binascii import crc32
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from lakeforge.llm import sequence_packing as packing

# Made-up texts with the odd cases a corpus brings.
TEXTS = [None, "", " ", "The END.\n\nIt's a\ttab\x01 x \x01 \x1c,é ΑΣ ΣΑ.", "<|endoftext|>.<|startoftext|> a", "long words " * 3000, "a", "a"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_in_the_library(path):
    library, words = Tokenizer.from_file(path), packing.word_ids(packing.read_vocabulary(path))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from([" ", "\n", "a", "The", "'s", "é", "e", "́", "\x01", ".", "<|endoftext|>", "İ", "12"]) | st.text(max_size=3)).map("".join))
    def check(text):
        assert np.frombuffer(words.of([text])[0], dtype="<i4").tolist() == library.encode(text, add_special_tokens=False).ids

    check()


def test_every_token_has_its_place(spark, path, tmp_path):
    spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(path)
    rows = packing.run_packed_documents(spark, str(tmp_path), path).collect()
    sequences = defaultdict(list)
    for i, text in enumerate(TEXTS):
        ids, own = [*library.encode(text or "", add_special_tokens=False).ids, 0], sorted(r for r in rows if r.doc_id == i)
        assert [r.start for r in own] == list(range(0, len(ids), 2048)) and [r.piece for r in own] == list(range(len(own)))
        for r in own:
            part = ids[r.start : r.start + 2048]
            assert (r.length, r.ids_crc32) == (len(part), crc32(np.array(part, dtype="<u4").tobytes()))
            sequences[r.sequence_id].append((r.offset, r.length))
    for held in map(sorted, sequences.values()):
        assert [at for at, _ in held] == np.cumsum([0, *[n for _, n in held]]).tolist()[:-1] and sum(held[-1]) <= 2048

    pieces = packing.token_pieces(spark.createDataFrame([(1, "a b c d e"), (2, "f")], "id long, text string"), path, capacity=4)
    joined = packing.joined_sequences(packing.pack(pieces.drop("id"), capacity=4)).collect()
    assert sorted(len(r.ids) for r in joined) == [16, 16]


@pytest.mark.parametrize("shard_size", [100, 10_000])
def test_few_sequences(spark, shard_size):
    lengths = np.random.default_rng(1).integers(1, 1000, 2000).tolist()
    df = spark.createDataFrame([(n, "clashing name") for n in lengths], "length int, offset string")
    rows = packing.pack(df, 1000, shard_size).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    least = -(-sum(lengths) // 1000)
    assert len({r.sequence_id for r in rows}) <= least * 1.03 + 2 * -(-2000 // shard_size)
    assert packing.pack(df.limit(0)).collect() == []


def test_smallest_piece_gives_way_to_two_that_fit_better():
    # 6 + 3 leaves a gap of 1, which 2 + 2 in place of the 3 fills.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0] and sorted(offset.tolist()) == [0, 0, 6, 8]
