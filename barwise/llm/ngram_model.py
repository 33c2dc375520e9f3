"""Scores texts with a bigram model whose counts are held in a log-frequency Bloom filter.

A bigram seen c times enters the filter with the levels 1, 2, ... up to the number of binary digits of c. To read a
count back, levels are probed in turn until one is missing. The filter grows with the training texts and is dealt over
tasks by bigram: none holds more than its part. Documents are scored in chunks. Each chunk asks every part for its own
bigrams and gets their levels back, in the same way as it gets the exact counts of its single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import mix, slices, text_bytes, word_hashes
from barwise.sources.sinks import work_dir

#: Stands for the end of a text, which counts as a token.
END = np.uint64(0x5851F42D4C957F2D)
#: Bits of the filter for each training token, and probes for each level.
BITS, PROBES = 5, 4
#: Text of one chunk of documents and of what one task counts, in bytes.
CHUNK, SHARE = 8 << 20, 16 << 20
#: Weights of the bigrams among which the corpus decides.
WEIGHTS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, each text's last one being its end, and where each text begins."""
    words, at = word_hashes(texts)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _bigrams(tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bigram hashes and the places of their second tokens; none begins in another text."""
    second = np.ones(len(tokens), bool)
    second[at[:-1]] = False
    second = np.flatnonzero(second)
    return mix(tokens[second - 1] * np.uint64(3) + mix(tokens[second])), second


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The task (0 to parts - 1) that counts each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _by_part(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Ranges of sorted hashes that belong to one task."""
    edges = np.searchsorted(_part(hashes, parts), np.arange(parts + 1))
    yield from ((i, slice(a, b)) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b)


def _words_of_chunks(parts: int):
    """(part, chunk, words, counts): the distinct words of a chunk's texts, with their counts in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, learned = batch.column("chunk").to_numpy(), batch.column("learned").to_numpy(zero_copy_only=False)
            texts = text_bytes(batch.column("text"))
            for chunk in np.unique(chunks):
                rows = np.flatnonzero(chunks == chunk)
                words, counts = [], []
                own = [texts[i] for i in rows]
                for lo, hi in slices(own):
                    tokens, at = _tokens(own[lo:hi])
                    train = np.repeat(learned[rows[lo:hi]], np.diff(at))
                    found, which = np.unique(tokens, return_inverse=True)
                    words.append(found)
                    counts.append(np.bincount(which, train, len(found)))
                words, which = np.unique(np.concatenate(words), return_inverse=True)
                counts = np.bincount(which, np.concatenate(counts), len(words)).astype(np.float32)
                out = [(i, int(chunk), words[s].tobytes(), counts[s].tobytes()) for i, s in _by_part(words, parts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["part", "chunk", "words", "counts"])

    return run


def _totals(table: pa.Table) -> pa.Table:
    """Gives each chunk the corpus counts of its words. The first row also has the sums for the whole part."""
    asked = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.float32) for x in table.column("counts").to_pylist()])
    words, which = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(which, counts, len(words))
    answers = np.split(totals[which].astype(np.float32), np.cumsum([len(x) for x in asked])[:-1])
    sums = {"tokens": totals.sum(), "known": (totals > 0).sum(), "once": (totals == 1).sum(), "twice": (totals == 2).sum()}
    only_first = {k: pa.array([int(v)] + [0] * (len(asked) - 1), pa.int64()) for k, v in sums.items()}
    return pa.table({"chunk": table.column("chunk"), "words": table.column("words"), "counts": [x.tobytes() for x in answers], **only_first})


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """What tells bigrams apart: the part, then the low half of the hash."""
    return (_part(hashes, parts).astype(np.uint64) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _bigrams_of_chunks(parts: int):
    """(part, chunk, grams, counts): the distinct bigrams of a chunk's texts, with their counts in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, learned = batch.column("chunk").to_numpy(), batch.column("learned").to_numpy(zero_copy_only=False)
            texts = text_bytes(batch.column("text"))
            for chunk in np.unique(chunks):
                rows = np.flatnonzero(chunks == chunk)
                keys, counts = [], []
                own = [texts[i] for i in rows]
                for lo, hi in slices(own):
                    tokens, at = _tokens(own[lo:hi])
                    grams, second = _bigrams(tokens, at)
                    found, which = np.unique(_keys(grams, parts), return_inverse=True)
                    keys.append(found)
                    counts.append(np.bincount(which, np.repeat(learned[rows[lo:hi]], np.diff(at))[second], len(found)))
                keys, which = np.unique(np.concatenate(keys), return_inverse=True)
                counts = np.bincount(which, np.concatenate(counts), len(keys)).astype(np.uint32)
                grams = keys.astype(np.uint32)
                edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
                out = [
                    (i, int(chunk), grams[a:b].tobytes(), counts[a:b].tobytes())
                    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["part", "chunk", "grams", "counts"])

    return run


def _places(grams: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    """Bit of each bigram at a level, within its part of the filter."""
    x = mix((grams.astype(np.uint64) << np.uint64(16)) + np.uint64(level * 256 + probe))
    return (x >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)


def filter_bits(tokens: int, parts: int) -> int:
    """Bits of each part of a filter for so many training tokens."""
    return max(64, BITS * tokens // parts // 8 * 8)


class CountFilter:
    """One part of the filter. ``highest`` is the last level that entered it."""

    def __init__(self, held: np.ndarray, highest: int) -> None:
        self.held, self.highest = held, highest

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, bits: int) -> CountFilter:
        """Holds distinct bigrams with their counts; a count of 0 leaves no trace."""
        digits = np.frexp(counts)[1]
        held, highest = np.zeros(bits, bool), int(digits.max(initial=0))
        for level in range(1, highest + 1):
            for probe in range(PROBES):
                held[_places(grams[digits >= level], level, probe, bits)] = True
        return cls(held, highest)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level up to which every level is found; 0 for an unseen bigram."""
        found, alive = np.zeros(len(grams), np.uint8), np.arange(len(grams))
        for level in range(1, self.highest + 1):
            for probe in range(PROBES):
                alive = alive[self.held[_places(grams[alive], level, probe, len(self.held))]]
            found[alive] = level
        return found


def _levels(bits: int):
    """Gives each chunk the levels of its distinct bigrams in ascending order. The first row also has the bits set."""

    def run(table: pa.Table) -> pa.Table:
        chunks = table.column("chunk").to_numpy()
        asked = [np.frombuffer(x, np.uint32) for x in table.column("grams").to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
        grams, which = np.unique(np.concatenate(asked), return_inverse=True)
        part = CountFilter.of(grams, np.bincount(which, counts, len(grams)), bits)
        levels = part.levels(grams)
        places = np.split(which, np.cumsum([len(x) for x in asked])[:-1])
        order = np.argsort(chunks, kind="stable")
        own, starts = np.unique(chunks[order], return_index=True)
        # A chunk whose texts lie in several batches asks several times and gets one answer.
        answers = [levels[np.unique(np.concatenate([places[i] for i in rows]))].tobytes() for rows in np.split(order, starts[1:])]
        held = [int(part.held.sum())] + [0] * (len(own) - 1)
        return pa.table({"part": pa.array([table.column("part")[0].as_py()] * len(own), pa.int64()), "chunk": own, "levels": answers, "held": held})

    return run


def _scores(totals: dict[str, int], parts: int, false_hits: float):
    n, known = totals["tokens"], totals["known"]
    discount = totals["once"] / max(1, totals["once"] + 2 * totals["twice"])
    discount = min(max(discount, 0.1), 0.9)

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = np.concatenate([np.frombuffer(x or b"", np.uint64) for x in answers.column("words").to_pylist()])
        counts = np.concatenate([np.frombuffer(x or b"", np.float32) for x in answers.column("counts").to_pylist()])
        order = np.argsort(words)
        words, counts = words[order], counts[order].astype(float)
        texts = text_bytes(docs.column("text").combine_chunks())
        learned = docs.column("learned").to_numpy()
        # Parts answer for the bigrams in ascending order, so the levels fit the chunk's own sorted bigrams.
        keys = np.unique(np.concatenate([np.unique(_keys(_bigrams(*_tokens(texts[lo:hi]))[0], parts)) for lo, hi in slices(texts)]))
        by_part = answers.filter(answers.column("levels").is_valid()).sort_by("part")
        levels = np.frombuffer(b"".join(by_part.column("levels").to_pylist()), np.uint8).astype(np.int64)
        sizes, seen, base, scores = [], [], [], []
        for lo, hi in slices(texts):
            tokens, at = _tokens(texts[lo:hi])
            c = counts[np.searchsorted(words, tokens)]
            add = lambda x, at=at: np.add.reduceat(x, at[:-1])
            sizes.append(np.diff(at))
            seen.append(add((c > 0).astype(np.int64)))
            base.append(add(np.log10((c + 1) / (n + known + 1))))
            # Absolute discounting leaves a share for all unseen words together.
            single = np.where(c > 0, c - discount, discount * known + 1) / (n + 1)
            grams, second = _bigrams(tokens, at)
            level, before = levels[np.searchsorted(keys, _keys(grams, parts))], c[second - 1]
            own = np.repeat(learned[lo:hi], np.diff(at))[second]
            # The least count of a level; a training text doesn't count its own bigram when weights are chosen.
            count = np.where(level > 0, 2.0 ** (level - 1), 0.0)
            honest = np.where(own, np.maximum(count - 1, 0), count)
            most = 0.5 / false_hits
            trust = before / (before + 5)
            sums = []
            for held in (count, honest):
                pair = np.minimum(held / np.maximum(before, 1), most * single[second]) / 1.5
                for weight in WEIGHTS:
                    p = single.copy()
                    p[second] = (1 - weight * trust) * single[second] + weight * trust * pair
                    sums.append(add(np.log10(p)))
            scores.append(np.stack(sums, axis=1))
        scores = np.concatenate(scores)
        return pa.table(
            {
                "doc_id": docs.column("doc_id"), "learned": docs.column("learned"), "n_tokens": np.concatenate(sizes),
                "n_known": np.concatenate(seen), "base_score": np.concatenate(base),
                "scores": list(scores[:, : len(WEIGHTS)]), "honest": list(scores[:, len(WEIGHTS) :]),
            }
        )

    return run


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """doc_id, learned, n_tokens, n_known, train_tokens, base_score and score of whole texts; null counts as empty.

    The model learns from rows where ``learned`` holds. ``base_score`` is the log10 probability under single words with
    one added to each count, ``score`` that of the model: bigrams and discounted single words, mixed with the weight
    that suits the training texts best when each leaves out itself. All words that training lacks share one probability.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    size = docs.agg(F.sum(F.octet_length("text") + 1), F.min("doc_id"), F.max("doc_id")).first()
    bytes_, low, high = (x or 0 for x in size)
    parts = bytes_ // SHARE + 8
    width = max(1, (high - low + 1) * CHUNK // max(1, bytes_))
    docs = docs.withColumn("chunk", F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1)))
    words = docs.mapInArrow(_words_of_chunks(parts), "part long, chunk long, words binary, counts binary")
    sums = ["tokens", "known", "once", "twice"]
    kinds = "chunk long, words binary, counts binary, " + ", ".join(f"{x} long" for x in sums)
    answers = words.groupBy("part").applyInArrow(_totals, kinds).checkpoint()
    totals = answers.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in sums]).first().asDict()
    bits = filter_bits(totals["tokens"], parts)
    grams = docs.mapInArrow(_bigrams_of_chunks(parts), "part long, chunk long, grams binary, counts binary")
    levels = grams.groupBy("part").applyInArrow(_levels(bits), "part long, chunk long, levels binary, held long").checkpoint()
    # Its power is the chance that a bigram which was never seen is found.
    full = (levels.agg(F.sum("held")).first()[0] or 0) / (parts * bits)
    answers = answers.select("chunk", "words", "counts").unionByName(levels.select("chunk", "part", "levels"), allowMissingColumns=True)
    scored = docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scores(totals, parts, max(full**PROBES, 1e-6)),
        "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, scores array<double>, honest array<double>",
    )
    scored = scored.checkpoint()
    fit = scored.where("learned").agg(*[F.sum(F.get("honest", F.lit(i))) for i in range(len(WEIGHTS))]).first()
    best = max(range(len(WEIGHTS)), key=lambda i: fit[i] if fit[i] is not None else 0.0)
    return scored.select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score",
        F.get("scores", F.lit(best)).alias("score"),
    )
