"""Token counts that follow edits without encoding a text again.

A text is split into pre-tokens, which are encoded independently.  Its tree is a
segment tree over them: leaves hold the characters and tokens of a pre-token,
inner nodes the sums of their two children, the root those of the text.  An edit
finds its leaves by descending on the character sums, encodes only the text it
touches plus what can change at its borders, and updates the sums above.

Where an edit changes the number of pre-tokens, the first touched leaf takes the
new stretch and the others become empty, so the tree keeps its shape.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocrop.llm.chat_tree import SPLIT_PATTERN, load_encoding
from heliocrop.llm.frames import with_computed

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
#: Longest pre-token that depends on letters after its first character, such as 're.
_LOOKAHEAD = 3


class TokenCounts(dict):
    """Tokens of each pre-token, encoded when first seen; forgotten beyond ``most_known``."""

    def __init__(self, ranks_file: str, most_known: int = 100_000):
        self._encoding = load_encoding(ranks_file)
        self._most_known = most_known

    def __missing__(self, piece: str) -> int:
        if len(self) >= self._most_known:
            self.clear()
        self[piece] = count = len(self._encoding.encode_ordinary(piece))
        return count


class TokenTree:
    """``sums[i]`` has the characters and tokens below node ``i``; node 1 is the root."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def build(cls, text: str, counts: TokenCounts) -> TokenTree:
        pieces = _PRE_TOKEN.findall(text)
        leaves = 1 << max(0, len(pieces) - 1).bit_length()
        sums = np.zeros((2 * leaves, 2), np.int32)
        sums[leaves : leaves + len(pieces), 0] = list(map(len, pieces))
        sums[leaves : leaves + len(pieces), 1] = list(map(counts.__getitem__, pieces))
        while leaves > 1:
            sums[leaves // 2 : leaves] = sums[leaves : 2 * leaves : 2] + sums[leaves + 1 : 2 * leaves : 2]
            leaves //= 2
        return cls(sums)

    @classmethod
    def load(cls, stored: bytes) -> TokenTree:
        """The tree of which ``dump`` made these bytes."""
        return cls(np.frombuffer(stored, f"<u{stored[0]}", offset=1).reshape(-1, 2).astype(np.int32))

    def dump(self) -> bytes:
        """The sums in as few bytes each as the largest needs, after a byte that tells how many."""
        kind = np.min_scalar_type(self.sums.max())
        return bytes([kind.itemsize]) + self.sums.astype(kind.newbyteorder("<")).tobytes()

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if start + self.sums[node, 0] <= position:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        node = leaf + self.leaves
        change = np.array([characters, tokens], np.int32) - self.sums[node]
        while node and change.any():
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counts: TokenCounts) -> tuple[str, int]:
        """Replaces ``text[start:end]``; returns the new text and the characters encoded."""
        edited = text[:start] + new + text[end:]
        if not text:
            self.sums = TokenTree.build(edited, counts).sums
            self.leaves = len(self.sums) // 2
            return edited, len(edited)
        leaf, begin = self.leaf_at(max(0, min(start, len(text)) - _LOOKAHEAD))
        while begin and text[begin - 1].isspace():  # a run of white space is split by what follows it
            leaf, begin = self.leaf_at(begin - 1)
        shift, settled = len(edited) - len(text), start + len(new)
        bounds, last = [begin], leaf  # old leaf ends from the first touched leaf on
        at, tokens = begin, 0
        for piece in _PRE_TOKEN.finditer(edited, begin):
            at = piece.end()
            tokens += counts[piece[0]]
            if at < settled or at - shift <= begin:
                continue
            while bounds[-1] < at - shift and last < self.leaves:
                bounds.append(bounds[-1] + int(self.sums[last + self.leaves, 0]))
                last += 1
            if bounds[bisect_left(bounds, at - shift)] == at - shift:
                break
        else:
            last = self.leaves
        for touched in range(leaf + 1, last):
            if self.sums[touched + self.leaves, 0]:
                self.put(touched, 0, 0)
        self.put(leaf, at - begin, tokens)
        return edited, at - begin


def build_trees(docs: DataFrame, text: str, ranks_file: str) -> DataFrame:
    """Each document as struct ``row`` with its ``tree``, to be stored beside it. Null counts as empty."""

    def compute(counts: TokenCounts, texts: pa.Array) -> dict[str, pa.Array]:
        trees = (TokenTree.build(text, counts).dump() for text in texts.to_pylist())
        return {"tree": pa.array(trees, pa.binary())}

    return with_computed(docs, text, compute, "tree binary", start=partial(TokenCounts, ranks_file))


def _in_order(edits: list[dict | None] | None) -> list[tuple[int, int, int, str]]:
    """Start, end, number and new text of the edits that have a place, as they follow in the text."""
    placed = ((n, e) for n, e in enumerate(edits or ()) if e and e["start"] is not None and e["end"] is not None)
    return sorted((e["start"], e["end"], n, e["new"] or "") for n, e in placed)


def apply_edits(trees: DataFrame, text: list[str], edits: Column, ranks_file: str) -> DataFrame:
    """Applies each row's edits to its text and ``tree``.

    ``edits`` is an array of (``start``, ``end``, ``new``) in characters of the
    text as it was.  Ranges are cut to the text, and one that reaches into the
    next edit's ends where that starts; edits at one place keep their order.  A null
    array or replacement counts as empty, and an edit without start or end as none.
    Returns ``row``
    with ``edited``, the new ``tree``, token counts before and after, and the
    characters that were encoded.
    """

    def compute(counts: TokenCounts, texts: pa.Array, trees: pa.Array, edits: pa.Array) -> dict[str, pa.Array]:
        out = []
        for text, sums, changes in zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist(), strict=True):
            tree, encoded, limit = TokenTree.load(sums), 0, len(text)
            before = tree.tokens
            for start, end, _, new in reversed(_in_order(changes)):  # from the end, so that earlier places stay valid
                start = min(max(start, 0), limit)
                text, size = tree.edit(text, start, min(max(end, start), limit), new, counts)
                encoded, limit = encoded + size, start
            out.append((text, tree.dump(), before, tree.tokens, encoded))
        kinds = (pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*out, strict=True)) or [()] * len(kinds)
        names = ("edited", "tree", "tokens_before", "tokens_after", "chars_encoded")
        return {n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)}

    schema = "edited string, tree binary, tokens_before long, tokens_after long, chars_encoded long"
    return with_computed(
        trees, text, compute, schema, F.col("tree"), edits, start=partial(TokenCounts, ranks_file)
    )
