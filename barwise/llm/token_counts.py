"""Token counts of a byte-level BPE tokenizer, most of them without merging.

A byte-level BPE splits a text into pre-tokens and merges the bytes of each. Which vocabulary strings encode
alone as one token doesn't depend on the texts, so it is proved once, by encoding each. A pre-token among them
counts 1; only the other pre-tokens are encoded, each distinct one once while it stays in the worker's memory.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barwise.llm.text import with_columns

#: How a byte-level BPE tokenizer splits a text.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Lengths of so many pre-tokens are remembered.
REMEMBERED = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Every vocabulary string that encodes alone as its one token, with the length 1."""
    ids = sorted(tokenizer.get_vocab().values())
    texts = [x for x in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=True) if x and "�" not in x]
    texts = [x for x in texts if PRE_TOKENS.fullmatch(x)]
    return {x: 1 for x, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True) if len(e) == 1}


class TokenCounter:
    """Counts tokens as the tokenizer does; special strings inside a text are one token each."""

    def __init__(self, definition: str, whole: dict[str, int]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole, self.lengths = whole, dict(whole)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(self, texts: list[str | None]) -> np.ndarray:
        counts, waiting = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            parts = [text or ""]
            if self.special and self.special.search(parts[0]):
                parts = self.special.split(parts[0])
                counts[i] = len(parts) - 1
            for part in parts:
                found = PRE_TOKENS.findall(part)
                known = list(map(self.lengths.get, found))
                if None in known:
                    new = [x for x, n in zip(found, known, strict=True) if n is None]
                    waiting.append((i, new))
                    known = [n for n in known if n is not None]
                counts[i] += sum(known)
        distinct = list({x for _, new in waiting for x in new})
        encoded = self.tokenizer.encode_batch_fast(distinct, add_special_tokens=False)
        lengths = dict(zip(distinct, map(len, encoded), strict=True))
        for i, new in waiting:
            counts[i] += sum(map(lengths.__getitem__, new))
        if len(self.lengths) + len(lengths) > REMEMBERED:
            self.lengths = dict(self.whole)
        if len(lengths) <= REMEMBERED:
            self.lengths.update(lengths)
        return counts


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, keep: list[str] | None = None) -> DataFrame:
    """Adds n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to rows with a ``text``.

    A null text counts as empty: no bytes, no tokens. Whole texts count, without added tokens, truncation or padding.
    ``keep`` names the other columns that stay, all by default.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    definition, whole = tokenizer.to_str(), whole_tokens(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole))
    key = hash(definition)

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(*shared.value)
        texts = batch.column("text").to_pylist()
        n_bytes = [len(x.encode("utf-8", "surrogatepass")) if x else 0 for x in texts]
        counts = np.concatenate([_counters[key].count(texts[i : i + 500]) for i in range(0, len(texts), 500)] or [[]])
        counts = counts.astype(np.int64)
        return [pa.array(n_bytes, pa.int64()), pa.array(counts), pa.array(counts > limit)]

    return with_columns(docs, count, "n_bytes long, n_tokens long, over_limit boolean", keep)
