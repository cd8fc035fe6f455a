"""Token ids of many texts at once, encoding each distinct word once while it is remembered.

Made for ``tokenizers`` vocabularies that drop white space and split letters
from punctuation (word BPE): a chunk between ASCII white space then has the same
ids wherever it stands, so its ids can be reused.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: The letters from U+00C0 to U+00FF.  Like ASCII letters, none joins with a neighbour into another letter.
_ACCENTED = "À-ÖØ-öø-ÿ"
#: Such letters, then at most one run of ASCII signs but the apostrophe: exactly one or two pre-tokens.
_PLAIN = rf"^(?P<letters>[A-Za-z{_ACCENTED}]+)(?P<signs>[!-&(-/:-@\[-`{{-~]*)$"

#: Words that the library encodes at once; its results take far more memory than the ids.
_BATCH = 1_000


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    About ``most_known`` words are remembered beside those of the texts at hand.
    Words not met for longest are forgotten first, which changes no ids.
    """

    def __init__(self, tokenizer_file: str, most_known: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.most_known = most_known
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: Accented letters as the vocabulary writes them.
        self.spelled = {n: split(chr(n))[0][0] for n in range(0xC0, 0x100) if chr(n).isalpha()}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        """Ids of single pre-tokens, each of lower-case letters or of signs."""
        for piece in pieces:
            spelled = piece if piece.isascii() else piece.translate(self.spelled)
            yield [t.id for t in self.model.tokenize(spelled)]

    def _chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        """Ids of chunks of any form."""
        for at in range(0, len(chunks), _BATCH):
            for found in self.tokenizer.encode_batch_fast(chunks[at : at + _BATCH], add_special_tokens=False):
                yield found.ids

    def _ids(self, words: pa.Array, encode: Callable[[list[str]], Iterator[list[int]]]) -> pa.Array:
        """Ids of each word (null for null); ``encode`` gives those of words not remembered."""
        distinct = words.dictionary_encode()
        keys = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.recent) > self.most_known // 2:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        recent.update((key, older[key]) for key in keys if key not in recent and key in older)
        unseen = [key for key in keys if key not in recent]
        for key, ids in zip(unseen, encode(unseen), strict=True):
            recent[key] = b"".join([i.to_bytes(4, "little") for i in ids])
        return pa.array([recent[key] for key in keys], pa.large_binary()).take(distinct.indices)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a string array without nulls, as bytes."""
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        parts = pc.extract_regex(chunks.dictionary, _PLAIN)
        other = parts.is_null()
        letters = self._ids(pc.utf8_lower(pc.struct_field(parts, "letters")), self._pieces)
        signs = self._ids(pc.struct_field(parts, "signs"), self._pieces)
        known = pc.binary_join_element_wise(letters, signs, pa.scalar(b"", pa.large_binary()))
        known = pc.replace_with_mask(known, other, self._ids(chunks.dictionary.filter(other), self._chunks))
        ids = known.take(chunks.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1)[np.asarray(split.offsets) - split.offsets[0].as_py()]
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            yield data[start:end].to_pybytes() if end > start else b""

    def encode(self, text: bytes) -> bytes:
        """The ids of one UTF-8 text, as bytes."""
        return next(self.encode_all(pa.array([text.decode()])))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that the tasks of one Python worker use in turn, so that each finds the words of those before."""
    return WordEncoder(tokenizer_file)
