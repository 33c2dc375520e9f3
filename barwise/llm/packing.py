"""Packs tokenised documents into training windows of a fixed length, online.

Each document goes to the fill level that keeps the sum of squares of the numbers of partly filled windows per
level smallest; the state is one array with a count for each level. Documents longer than a window fill whole
windows first. What is still partly filled at the end of a task is cut and joined into full windows, and the last
rest into windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barwise.llm.text import tidy

#: Ids of so many words are remembered by a task, at some 250 bytes a word.
REMEMBERED = 1_000_000
#: Texts that are split into words at once, at some ten times their size in memory.
TEXTS = 100
#: So many partly filled windows are kept open before they are joined.
OPEN_WINDOWS = 4096

#: What str.split() takes for white space and a tokenizer doesn't.
_ODD_SPACES = regex.compile("[\x1c-\x1f]")


class WordEncoder:
    """Token ids of texts whose tokenizer drops white space and lowers case: each distinct word is encoded once."""

    def __init__(self, definition: str, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for x, i in vocabulary.items() if suffix and x.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in another order, their joined ids, and how many ids each has.

        Words of letters, with a comma or full stop at most, are encoded as one text: a tokenizer ends a word after
        the letters and after the mark. If it finds other ends, each word is encoded alone.
        """
        plain = [x for x in words if x.isalpha()]
        marked = [x for x in words if x[-1:] in (",", ".") and x[:-1].isalpha()]
        joined = plain + marked
        joined = [" ".join(joined[at : at + 200]) for at in range(0, len(joined), 200)]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(plain) + 2 * len(marked):
            plain, marked, ids, ends = [], [], ids[:0], ends[:0]
        ends = np.concatenate((ends[: len(plain)], ends[len(plain) + 1 :: 2]))
        rest = list(set(words) - set(plain) - set(marked))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        joined = np.concatenate((ids, np.fromiter(chain.from_iterable(encoded), np.uint32)))
        lengths = np.concatenate((np.diff(ends, prepend=0), np.array([len(x) for x in encoded], np.int64)))
        return plain + marked + rest, joined, lengths

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without added tokens; null counts as empty."""
        if len(self.known) > self.remembered:
            self.known.clear()
        lowered = [(x.lower() if x.isascii() else x) if x else "" for x in texts]
        words = [[x] if _ODD_SPACES.search(x) else x.split() for x in lowered]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        for at in range(0, len(new), 5000):
            part, ids, lengths = self._encode_words(new[at : at + 5000])
            data, ends = ids.tobytes(), (np.cumsum(lengths) * ids.itemsize).tolist()
            self.known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), np.uint32) for x in words]


class Packer:
    """Windows of one task. A piece is (document, start in it, ids, ids of the document, window, offset)."""

    def __init__(self, length: int, first_window: int) -> None:
        self.length, self.next = length, first_window
        self.counts = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)
        self.n_open = 0

    def _window(self) -> int:
        self.next += 1
        return self.next - 1

    def _placed(self, pieces: list[tuple]) -> Iterator[tuple]:
        window, offset = self._window(), 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, window, offset
            offset += len(ids)

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        """Takes a document; gives the pieces of windows that are full now."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            yield from self._placed([(doc, start, ids[start : start + self.length], len(ids))])
        if size := len(ids) - whole:
            level = self._best_level(size)
            pieces = self.open[level].pop() if level else []
            pieces.append((doc, whole, ids[whole:], len(ids)))
            if level:
                self.counts[level] -= 1
                self.n_open -= 1
            if level + size == self.length:
                yield from self._placed(pieces)
            else:
                self.counts[level + size] += 1
                self.open[level + size].append(pieces)
                self.n_open += 1
            if self.n_open > OPEN_WINDOWS:
                yield from self.close()

    def _best_level(self, size: int) -> int:
        """The level, 0 for a new window, after which the sum of squared counts is smallest; the fullest of equals."""
        room = self.counts[: self.length - size + 1]
        after = 2 * self.counts[size : self.length + 1] + 1
        after[-1] = 0  # a full window counts no more
        change = after - np.where(room > 0, 2 * room - 1, 0)
        change[1:][room[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def close(self) -> Iterator[tuple]:
        """Joins all partly filled windows, cutting documents where a window is full."""
        left, size = [], 0
        for level in sorted(self.open, reverse=True):
            for doc, start, ids, total in chain.from_iterable(self.open[level]):
                while len(ids):
                    part = ids[: self.length - size]
                    left.append((doc, start, part, total))
                    start, size, ids = start + len(part), size + len(part), ids[len(part) :]
                    if size == self.length:
                        yield from self._placed(left)
                        left, size = [], 0
        while size:
            room, taken = 1 << (size.bit_length() - 1), []
            size -= room
            while room:
                doc, start, ids, total = left.pop(0)
                taken.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    left.insert(0, (doc, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            yield from self._placed(taken)
        self.open.clear()
        self.counts[:] = 0
        self.n_open = 0


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, remembered: int = REMEMBERED
) -> DataFrame:
    """One row per piece of a document: doc_id, start, ids (binary, little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset.

    A document's ids are those of its whole text, then ``end_id``; a null or empty text has ``end_id`` alone. Rows
    that repeat a doc_id are packed one by one. Windows never span tasks, so no row is shuffled; a task that runs
    again gives the same windows. A task remembers the ids of ``remembered`` words, and its worker gives that memory back
    when it ends.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path).to_str())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value, remembered)  # not global: what a task leaves there is never found again
        packer = Packer(length, TaskContext.get().partitionId() << 36)
        id_kind = pa.int64()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, window, offset = zip(*rows, strict=True)
            kinds = [id_kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            values = [doc, start, [x.astype("<u4").tobytes() for x in ids], total, window, offset]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

        rows: list[tuple] = []
        for batch in batches:
            id_kind = batch.column("doc_id").type
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                encoded = encoder.encode(part.column("text").to_pylist())
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    rows.extend(packer.add(doc, np.append(ids, np.uint32(end_id))))
                    if len(rows) >= 2000:
                        yield batch_of(rows)
                        rows = []
        rows.extend(packer.close())
        if rows:
            yield batch_of(rows)

    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [id_type, "long", "binary", "long", "long", "long"]
    return docs.select("doc_id", "text").mapInArrow(tidy(run), ", ".join(map(" ".join, zip(names, kinds, strict=True))))
