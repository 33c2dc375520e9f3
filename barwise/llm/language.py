"""Language identification with a string kernel.

The kernel of two texts is the share of character n-grams of one to three letters that they have in common
(presence, not counts; normalised by both sizes). Kernel ridge regression, one language against the rest, is
solved in the space that a set of landmark texts spans (Nystroem). As the kernel is a scalar product of presence
vectors, landmarks and coefficients multiply out to one weight matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import with_columns

#: Presence vectors have this many places; n-grams are hashed to them.
PLACES = 1 << 15
UNDETERMINED = "und"

_LETTERS = np.array([chr(c).lower().isalpha() for c in range(0x3000)])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the weight of every n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def presence(text: str | None, out: np.ndarray) -> None:
    """Sets the places of the whole text's n-grams in ``out`` to 1. All but letters count as one separator."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_LETTERS[np.minimum(codes, len(_LETTERS) - 1)] | (codes >= len(_LETTERS)), codes, 32)
    gram = np.zeros(len(codes), np.uint32)
    for order in range(3):
        if len(codes) <= order:
            break
        gram = (gram[: len(codes) - order] + codes[order:]) * np.uint32(0x9E3779B1)
        out[gram >> np.uint32(17)] = 1


def _packed(batch: pa.RecordBatch) -> list[pa.Array]:
    rows = []
    for text in batch.column("text").to_pylist():
        presence(text, row := np.zeros(PLACES, np.uint8))
        rows.append(np.packbits(row).tobytes())
    return [pa.array(rows, pa.binary())]


def fit_language_model(
    labelled: DataFrame, sample_per_language: int = 800, landmarks: int = 384, ridge: float = 1e-3
) -> LanguageModel:
    """Fits on about ``sample_per_language`` texts of every language (chosen by a hash of ``doc_id``).

    ``labelled`` has doc_id, text and lang; rows without a language or a letter don't count. No usable row gives
    a model without languages, which answers ``und``.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    share = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    chosen = reduce(
        lambda a, b: a | b, [(F.col("lang") == k) & (share <= sample_per_language / n) for k, n in sizes.items()]
    )
    order = F.xxhash64("doc_id", F.lit(12)).alias("order")
    sample = with_columns(usable.where(chosen).select("lang", order, "text"), _packed, "grams binary")
    sample = sample.select("lang", "order", "grams").toPandas().sort_values(["order", "lang"])
    packed = np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), -1)

    def grams(rows: np.ndarray) -> np.ndarray:
        x = np.unpackbits(packed[rows], axis=1).astype(np.float32)
        return x / np.sqrt(x.sum(axis=1, keepdims=True))

    languages = sorted(set(sample["lang"]))
    target = (sample["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(float)
    nth = sample.groupby("lang").cumcount().to_numpy()
    marks = grams(np.argsort(nth, kind="stable")[:landmarks])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    parts = np.array_split(np.arange(len(sample)), len(sample) // 100 + 1)
    near = np.concatenate([grams(rows) @ marks.T for rows in parts]).astype(float) @ root
    weight = target.sum(axis=0).max() / target.sum(axis=0) @ target.T
    inner = (near * weight[:, None]).T @ near + ridge * weight.sum() * np.eye(near.shape[1])
    solved = np.linalg.solve(inner, (near * weight[:, None]).T @ target)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to rows with a ``text``; ``keep`` names the other columns that stay, all by default.

    Texts that are null or have no letter get ``und`` and 0. The whole text counts, whatever its length.
    """

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        names, scores = [], []
        for start in range(0, len(texts), 64):
            part = texts[start : start + 64]
            grams = np.zeros((len(part), PLACES), np.uint8)
            for text, row in zip(part, grams, strict=True):
                presence(text, row)
            found = (grams.astype(np.float32) @ model.weights) / np.sqrt(
                np.maximum(grams.sum(axis=1, dtype=np.int64), 1)
            )[:, None]
            for text, row in zip(part, found, strict=True):
                known = bool(len(row)) and has_letter(text)
                best = int(row.argmax()) if known else -1
                names.append(model.languages[best] if known else UNDETERMINED)
                scores.append(min(1.0, max(0.0, float(row[best]))) if known else 0.0)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_columns(docs, predict, "lang_pred string, score double", keep)
