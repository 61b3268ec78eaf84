"""Deterministic automaton of a byte-level BPE vocabulary.

The merges are compiled one after another. The gadget of merge (u, v) adds an
arc for the new token uv beside every path u, v and takes arc v away behind u.
All arcs with one label lead to one state, so a state is named by its last
token, and ``follows(a, b)`` tells whether arc b still leaves state a after
all gadgets. A word has exactly one path of such arcs: its BPE encoding.

Reading bytes instead of tokens, several arcs can be under way at once. The
table makes that deterministic: a row stands for the set of arcs under way,
and reading a byte gives the next row, the token that ends the encoding so
far, and by how much the number of tokens changes. Rows are compiled when a
word first needs them and dropped together once there are ``max_rows``.
"""

from __future__ import annotations

import functools
import json

import regex

#: How byte-level BPE vocabularies split text into words before merging.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable
    Latin-1 characters stand for themselves, the other bytes for the letters
    from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Encodes and counts words of one vocabulary; see the module's text."""

    def __init__(self, vocabulary: str, max_rows: int = 150_000, max_pairs: int = 400_000):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ids = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.specials}
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            u, v, joined = ids[left], ids[right], ids[left + right]
            if joined in self._parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._ranks[u, v] = rank
            self._parts[joined] = (u, v, rank)
        self._arcs: dict[int, int] = {}
        self._label: list[int] = [-1]
        for token in [i for i, t in self.token_bytes.items() if len(t) == 1] + list(self._parts):
            self._add_label(token)
        self._within = self._labels_below()
        self.max_rows, self.max_pairs = max_rows, max_pairs
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._start_table()
        self.token_bytes |= {i: t.encode() for t, i in self.specials.items()}

    def _add_label(self, token: int) -> None:
        node = 0
        for byte in self.token_bytes[token]:
            key = node << 8 | byte
            if key not in self._arcs:
                self._arcs[key] = len(self._label)
                self._label.append(-1)
            node = self._arcs[key]
        self._label[node] = token

    def _labels_below(self, most: int = 12) -> list[tuple[int, ...] | None]:
        """The tokens that go on from each place of the label tree, or None if over ``most``."""
        below: list[tuple[int, ...] | None] = [()] * len(self._label)
        for key, node in reversed(self._arcs.items()):
            own = below[node] if self._label[node] < 0 or below[node] is None else (*below[node], self._label[node])
            above = below[key >> 8]
            together = None if own is None or above is None else above + own
            below[key >> 8] = together if together is None or len(together) <= most else None
        return below

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stood at one side of the token while it was built,
        each with the rank of the merge that used it up."""
        found, until = [(token, NEVER)], self._parts.get(token)
        while until:
            found.append((until[side], until[2]))
            until = self._parts.get(until[side])
        self._edges[token, side] = found
        return found

    def follows(self, a: int, b: int) -> bool:
        """Whether arc b leaves state a: no gadget joins them across the border
        before their own merges do. Of equal merges the left one comes first."""
        known = self._follows.get((a, b))
        if known is None:
            if len(self._follows) >= self.max_pairs:
                self._follows.clear()
            known = self._follows[a, b] = self._survives(a, b)
        return known

    def _survives(self, a: int, b: int) -> bool:
        right = self._edges.get((b, 0)) or self._edge(b, 0)
        for x, x_until in self._edges.get((a, 1)) or self._edge(a, 1):
            for y, y_until in right:
                rank = self._ranks.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _start_table(self) -> None:
        #: Rows by the arcs under way: (place in the label tree, last token before, tokens before less tokens now).
        first = ((0, -1, 0),)
        self._row_of = {first: 0}
        self._under_way = [first]
        self._table: list[dict[int, tuple[int, int, int]]] = [{}]

    def _compile(self, row: int, byte: int) -> tuple[int, int, int]:
        moved, last, change, arcs_of = [], -1, 0, self._arcs
        for node, before, tokens in self._under_way[row]:
            node = arcs_of.get(node << 8 | byte)
            if node is None:
                continue
            label = self._label[node]
            if label >= 0 and last < 0 and (before < 0 or self.follows(before, label)):
                last, change = label, tokens + 1
            within = self._within[node]
            if within is None:
                moved.append((node, before, tokens))
            elif before < 0:
                if within:
                    moved.append((node, before, tokens))
            else:
                alive = sum(self.follows(before, label) for label in within)
                if alive:
                    moved.append((node, before if alive < len(within) else -1, tokens))
        arcs = (*((n, b, t - change) for n, b, t in moved), (0, last, 0))
        target = self._row_of.get(arcs)
        if target is None:
            target = self._row_of[arcs] = len(self._table)
            self._table.append({})
            self._under_way.append(arcs)
        step = self._table[row][byte] = (target, last, change)
        return step

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if len(self._table) > self.max_rows:
            self._start_table()
        row, ends = 0, []
        for byte in word:
            step = self._table[row].get(byte) or self._compile(row, byte)
            row = step[0]
            ends.append(step[1])
        ids, at = [], len(word)
        while at:
            token = ends[at - 1]
            ids.append(token)
            at -= len(self.token_bytes[token])
        ids.reverse()
        return ids

    def count_word(self, word: bytes) -> int:
        """Number of tokens of one word, summed from the table's changes."""
        if len(self._table) > self.max_rows:
            self._start_table()
        row = total = 0
        for byte in word:
            row, _, change = self._table[row].get(byte) or self._compile(row, byte)
            total += change
        return total

    @functools.cached_property
    def special_pattern(self) -> regex.Pattern | None:
        """Finds the vocabulary's special strings, the longest first."""
        names = sorted(self.specials, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None


@functools.lru_cache(maxsize=2)
def compiled(vocabulary: str, **limits: int) -> TokenAutomaton:
    """The automaton of a vocabulary file's content, kept by each Python worker."""
    return TokenAutomaton(vocabulary, **limits)


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file (a few MB, whatever the corpus), which goes
    to the executors with the functions that use it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
