"""Token counts, encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from lakeforge.llm import bpe_codec, token_counts
from lakeforge.llm.token_automaton import compiled, read_vocabulary

PIECES = ["a", "aa", "the", " the", "  ", "\n", "\t", "é", "<|endoftext|>", "'s", "12", "!!", "==", "ing", "中", " ", "ß", "🙂", "\x1c", "\x85", "!\x1f"]
# Made-up texts with the odd cases a corpus brings.
TEXTS = [None, "", " ", "a" * 3000, "The end.<|endoftext|>'ll  \n\n x", "é" * 50 + " 中文🙂", "tab\tand\x0bmore  ", "The end."]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def test_words_encode_as_in_the_library(path, library):
    words = bpe_codec.TextEncoder(compiled(read_vocabulary(path)))
    counts = token_counts.WordCounts(words.automaton)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=25).map("".join), st.integers(1, 9))
    def check(text, chunk):
        expected = library.encode(text, add_special_tokens=False).ids
        assert words.of(text).tolist() == expected
        assert token_counts.count_text(text, counts, chunk) == len(expected)

    check()


def test_table_that_starts_anew_gives_the_same_ids(path, library):
    content = read_vocabulary(path)
    small = bpe_codec.TokenAutomaton(content, max_rows=5, max_pairs=5)
    for word in (" internationalisation", "aaaaaaa", "zzyzx"):
        assert small.encode_word(word.encode()) == library.encode(word, add_special_tokens=False).ids


def test_queries_on_odd_texts(spark, path, library, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (7, "The end.", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = sorted(
        (i if i is not None else -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
        for i, t, _ in rows
    )
    got = token_counts.run_token_counts(spark, str(tmp_path), path).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in bpe_codec.run_encoded_documents(spark, str(tmp_path), path).where("doc_id < 7").collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids_sha256 == digest(",".join(map(str, ids)))
        assert row.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))
        assert row.n_tokens == len(ids)


def test_empty_table(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty, path).count() == 0
    assert bpe_codec.with_digests(empty, path).count() == 0
