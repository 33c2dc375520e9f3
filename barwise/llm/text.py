"""Words, shingles and batches of documents, shared by the operators on text.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z. Words are told
apart by 64-bit hashes that are computed for a whole batch of texts at once.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text that are hashed at once; a longer text is taken alone.
SLICE_BYTES = 1 << 21
#: The same where shingles are made; it takes some 40 bytes of memory for each.
SHINGLED_BYTES = 1 << 18

#: Rows of a table of ids (some 30 bytes each) that are sent to every task; longer ones are joined by a shuffle.
FEW_IDS = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        step = SHINGLED_BYTES + 4096
        factors = np.full(-(-n // step) * step, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` bytes together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where the words of each text begin (one entry more than texts)."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    word = np.concatenate(([False], ~_SPACES[data]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    begin, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_STEP, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _power(_BACK, len(data))[begin])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate(([0], np.searchsorted(begin, ends)))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words count as one run, none as no run."""
    if not len(hashes):
        return hashes
    n = min(width, len(hashes))
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        total = mix(total * np.uint64(_STEP) + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(total)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, in order."""
    for lo, hi in slices(texts, SHINGLED_BYTES):
        hashes, at = word_hashes(texts[lo:hi])
        for i in range(hi - lo):
            yield shingles(hashes[at[i] : at[i + 1]], width)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, after which free memory goes back to the system: Python workers outlive their tasks and would keep it."""

    @functools.wraps(run)
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
        if trim:
            trim(0)

    return whole


def with_columns(
    df: DataFrame, make: Callable[[pa.RecordBatch], list[pa.Array]], fields: str, keep: list[str] | None = None
) -> DataFrame:
    """``df`` with columns that ``make`` computes batch by batch; they replace columns of the same names.

    ``keep`` names the columns that stay, all by default. Columns that only ``make`` needs aren't sent back.
    """
    new = df.sparkSession.createDataFrame([], fields).schema
    taken = {f.name.lower() for f in new}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in taken and (keep is None or c in keep)]
    schema = StructType([*[df.schema[i] for i in kept], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *make(batch)], schema.names)

    return df.mapInArrow(tidy(run), schema)


def id_remainder(n: int) -> Column:
    """crc32 of ``doc_id`` as text, modulo ``n``: splits documents into fixed folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def join_ids(rows: DataFrame, ids: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Joins ``rows``, as a rule with texts, and a table of ids. Up to ``FEW_IDS`` ids, the texts stay where they are."""
    ids = ids.checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, on, how)
