"""Language identification with string kernels.

Two texts are alike to the degree that they share byte n-grams of one, two and
three bytes: per n, the n-grams present in both over the geometric mean of those
present in each (a blended spectrum kernel on presence).  Kernel values against
a few landmark texts give each text a short feature vector (Nyström), on which
one ridge regression per language is fitted against the rest.

All of that is linear in a text's normalised n-gram presence, so the fitted
model is one matrix, and a batch of texts is scored by one matrix product.
N-grams of two and three bytes are hashed to ``_CELLS`` cells each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.llm.frames import with_computed

UNDETERMINED = "und"
#: Labelled texts per language that a model is fitted on, and those of them used as landmarks.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-3
_CELLS = 1 << 13
_WIDTHS = (256, _CELLS, _CELLS)
#: Texts per matrix product.
_ROWS = 128


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def presence(texts: pa.Array) -> np.ndarray:
    """Which n-gram cells occur in each text: one Boolean row per text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    found = np.zeros((len(texts), sum(_WIDTHS)), bool)
    if offsets[-1] == offsets[0]:
        return found
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    upper = (data >= ord("A")) & (data <= ord("Z"))
    data = np.where(upper, data + 32, data).astype(np.uint32)
    for row, (low, high) in enumerate(zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0], strict=True)):
        grams, base = data[low:high], 0
        for n, width in enumerate(_WIDTHS):
            if n:
                grams = (grams[:-1] << np.uint32(8)) | data[low + n : high]
            cells = grams if not n else (grams * np.uint32(2654435761)) >> np.uint32(32 - _CELLS.bit_length() + 1)
            found[row, base + cells.astype(np.int64)] = True
            base += width
            if high - low <= n + 1:
                break
    return found


def features(found: np.ndarray) -> np.ndarray:
    """Presence scaled so that products of rows are kernel values between 0 and 1."""
    out, base = found.astype(np.float32), 0
    for width in _WIDTHS:
        part = out[:, base : base + width]
        part /= np.sqrt(np.maximum(part.sum(1, keepdims=True), 1) * len(_WIDTHS))
        base += width
    return out


def fit(packed: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regression of each language against the rest, on Nyström features.

    ``packed`` has the presence of each text as bits; few rows are unpacked at a time.
    """

    def rows(at: np.ndarray) -> np.ndarray:
        return features(np.unpackbits(packed[at], axis=1, count=sum(_WIDTHS)))

    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((sum(_WIDTHS), 0), np.float32))
    label = np.array(labels)
    chosen = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS_PER_LANGUAGE] for k in languages])
    landmarks = rows(chosen)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    sound = values > 1e-6 * values[-1]
    to_features = landmarks.T @ (vectors[:, sound] / np.sqrt(values[sound])).astype(np.float32)
    blocks = np.array_split(np.arange(len(label)), -(-len(label) // _ROWS))
    z = np.concatenate([rows(at) @ to_features for at in blocks]).astype(np.float64)
    target = (label[:, None] == np.array(languages)).astype(np.float64)
    # Each language weighs the same, however many texts it has.
    weight = 1 / target.sum(0)[target.argmax(1)]
    gram = (z * weight[:, None]).T @ z + RIDGE * np.eye(z.shape[1])
    solution = np.linalg.solve(gram, (z * weight[:, None]).T @ target)
    return LanguageModel(languages, to_features @ solution.astype(np.float32))


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fits a model on at most ``SAMPLE_PER_LANGUAGE`` labelled texts of each language.

    The sample is fixed by a hash of the ids.  Only the n-gram presence of the
    sampled texts reaches the driver, two kilobytes each whatever their length.
    """
    labelled = docs.select(doc_id, text, lang).filter(F.col(lang).isNotNull() & has_letter(F.col(text)))
    order = Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)
    ids = labelled.select(doc_id, lang).withColumn("_at", F.row_number().over(order))
    ids = ids.filter(F.col("_at") <= SAMPLE_PER_LANGUAGE).select(F.col(doc_id).alias("_id")).distinct()
    sample = labelled.join(F.broadcast(ids), F.col(doc_id) == F.col("_id"), "left_semi").select(doc_id, text, lang)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return {"found": pa.array([np.packbits(row).tobytes() for row in presence(texts)], pa.binary())}

    rows = with_computed(sample, text, compute, "found binary").select(f"row.{doc_id}", f"row.{lang}", "found")
    rows = sorted(rows.toLocalIterator(), key=lambda r: (str(r[1]), r[0]))
    bits = np.frombuffer(b"".join(r["found"] for r in rows), np.uint8).reshape(len(rows), -(-sum(_WIDTHS) // 8))
    return fit(bits, [str(r[1]) for r in rows])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Each document as struct ``row`` with ``lang_pred`` and ``score`` (0 to 1).

    A null text and one without letters is ``und`` with score 0, as is every
    text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        languages, weights = shared.value
        if not languages:
            return {"best": pa.nulls(len(texts), pa.string()), "value": pa.nulls(len(texts), pa.float64())}
        scores = np.concatenate(
            [features(presence(texts[at : at + _ROWS])) @ weights for at in range(0, len(texts), _ROWS)]
        )
        best = scores.argmax(1)
        value = np.clip(scores[np.arange(len(best)), best], 0, 1).astype(float)
        return {"best": pa.array(languages, pa.string()).take(pa.array(best)), "value": pa.array(value)}

    known = has_letter(F.col("row")[text]) & F.col("best").isNotNull()
    return with_computed(docs, text, compute, "best string, value double").select(
        "row",
        F.when(known, F.col("best")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("value")).otherwise(0.0).alias("score"),
    )


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", least_score: float = 0.1) -> DataFrame:
    """The documents in one of the model's languages; those it cannot place go."""
    found = identify(docs, model, text)
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select("row.*")
