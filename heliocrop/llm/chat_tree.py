"""Chat conversations as prefix trees of tokens.

Conversations that begin with the same turns share those turns' tokens.  Sorting
by turns puts a tree's conversations in depth-first order, so one streaming pass
writes each turn that differs from the path before it, once.  Every turn becomes
a segment with the position of its first token on its own path and the token
ranges of its ancestors, to which its tokens may attend besides themselves.

A sequence ends at ``max_tokens``; the next one writes its first path in full
again.  Range partitioning by turns and id spreads a first turn, or a whole
conversation, that a third of the table shares.

Each turn reads ``<|im_start|>role`` + line end + text + ``<|im_end|>`` + line
end.  Control strings inside texts get a backslash after their first character,
and one more if they have some already, so every text can be restored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings with which chat templates mark turns; none stays as it is inside a text.
CONTROL_STRINGS = (START, END, "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)
_BARE = re.compile(rf"([<\[]\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_REST})")

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_RANGE = "struct<low: int, high: int>"
SCHEMA = (
    f"text_ids array<int>, segments array<struct<low: int, high: int, position: int, parent: int, loss: {_RANGE}, "
    f"attends: array<{_RANGE}>>>, conversations array<struct<conv_id: string, segment: int>>"
)


def escape(text: str) -> str:
    return _BARE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file; a relative name is looked up in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), ranks_file), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def conversations_in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its id as a string and its (role, text) turns, in tree order."""
    as_text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    one = F.struct(F.col(turn).alias("turn"), as_text(role).alias("role"), as_text(text).alias("text"))
    rows = turns.groupBy(F.col(conv_id).cast("string").alias("conv_id")).agg(F.array_sort(F.collect_list(one)).alias("t"))
    rows = rows.select("conv_id", F.transform("t", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    return rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")


def format_trees(
    turns: DataFrame, ranks_file: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", max_tokens: int = 32_768, trained_role: str = "assistant",
) -> DataFrame:
    """Token sequences of all conversations, shared turns written once per sequence.

    Returns one row per sequence (see ``SCHEMA``): ``text_ids``; per turn its
    token range, first position, parent segment, the range under the loss mask
    (the text of a ``trained_role`` turn, else empty) and its ancestors' ranges;
    and the last segment of each conversation.  Turns are ordered by number, then
    role and text; null roles and texts count as empty; repeated rows are
    repeated turns.
    """
    rows = conversations_in_order(turns, conv_id, turn, role, text)
    return rows.mapInArrow(partial(_write_trees, ranks_file, max_tokens, trained_role), SCHEMA)


class _Sequence:
    """A token sequence being written, with the path of the last conversation."""

    def __init__(self):
        self.ids, self.segments, self.leaves, self.path = [], [], [], []

    def add_turn(self, parts: list[list[int]], trained: bool) -> int:
        parent = self.path[-1][1] if self.path else -1
        position = attends = None
        if parent < 0:
            position, attends = 0, []
        else:
            above = self.segments[parent]
            position = above["position"] + above["high"] - above["low"]
            attends = [*above["attends"]]
            if attends and attends[-1]["high"] == above["low"]:
                attends[-1] = {"low": attends[-1]["low"], "high": above["high"]}
            else:
                attends.append({"low": above["low"], "high": above["high"]})
        low = len(self.ids)
        for part in parts:
            self.ids += part
        text = low + len(parts[0])
        self.segments.append({
            "low": low, "high": len(self.ids), "position": position, "parent": parent, "attends": attends,
            "loss": {"low": text, "high": text + len(parts[1]) if trained else text},
        })
        return len(self.segments) - 1


def _write_trees(ranks_file: str, limit: int, trained_role: str, batches: Iterator[pa.RecordBatch]):
    encode = load_encoding(ranks_file).encode_ordinary
    names = SCHEMA_NAMES
    sequence = _Sequence()
    for batch in batches:
        done = []
        for conv, turns in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
            if len(sequence.ids) >= limit:
                done.append(sequence)
                sequence = _Sequence()
            same = 0
            while same < min(len(turns), len(sequence.path)) and turns[same] == sequence.path[same][0]:
                same += 1
            del sequence.path[same:]
            for turn in turns[same:]:
                role = turn["role"].replace("\\", "\\\\").replace("\n", "\\n")
                parts = [encode(f"{START}{escape(role)}\n"), encode(escape(turn["text"])), encode(f"{END}\n")]
                sequence.path.append((turn, sequence.add_turn(parts, turn["role"] == trained_role)))
            sequence.leaves.append({"conv_id": conv, "segment": sequence.path[-1][1]})
        yield from _as_batch(done, names)
    yield from _as_batch([sequence] if sequence.leaves else [], names)


SCHEMA_NAMES = ("text_ids", "segments", "conversations")


def _as_batch(done: list[_Sequence], names: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    pair = pa.struct([("low", pa.int32()), ("high", pa.int32())])
    segment = pa.struct([
        ("low", pa.int32()), ("high", pa.int32()), ("position", pa.int32()), ("parent", pa.int32()), ("loss", pair),
        ("attends", pa.list_(pair)),
    ])
    leaf = pa.struct([("conv_id", pa.string()), ("segment", pa.int32())])
    if done:
        yield pa.RecordBatch.from_arrays([
            pa.array([s.ids for s in done], pa.list_(pa.int32())),
            pa.array([s.segments for s in done], pa.list_(segment)),
            pa.array([s.leaves for s in done], pa.list_(leaf)),
        ], names)


def read_back(sequences: DataFrame, ranks_file: str) -> DataFrame:
    """The conversations in ``format_trees`` output, as a model given one of them would see it.

    Returns ``conv_id`` (string), ``formatted`` (its path's text), ``turns``
    (role and text, restored) and ``trained`` (restored texts under the loss mask).
    """
    schema = "conv_id string, formatted string, turns array<struct<role: string, text: string>>, trained array<string>"
    return sequences.mapInArrow(partial(_read_trees, ranks_file), schema)


def _read_trees(ranks_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decode = load_encoding(ranks_file).decode_bytes
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        for ids, segments, leaves in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            rows = []
            for leaf in leaves:
                last = segments[leaf["segment"]]
                seen = [*last["attends"], {"low": last["low"], "high": last["high"]}]
                formatted = decode([i for r in seen for i in ids[r["low"] : r["high"]]]).decode()
                path, at = [], leaf["segment"]
                while at >= 0:
                    path.append(segments[at]["loss"])
                    at = segments[at]["parent"]
                trained = [unescape(decode(ids[r["low"] : r["high"]]).decode()) for r in path[::-1] if r["high"] > r["low"]]
                rows.append((leaf["conv_id"], formatted, _turns(formatted), trained))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.string(), pa.string(), turn_type, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["conv_id", "formatted", "turns", "trained"],
            )


def _turns(formatted: str) -> list[dict[str, str]]:
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(f"{END}\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append({"role": role, "text": unescape(text)})
    return turns
