"""Finds license notices by conditional compression.

A sentence that speaks of licensing is compressed alone and with each known notice as a dictionary. The notice that
saves most explains it best, and a comparison of the wording confirms or refuses it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: Usual one-sentence notices by license identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}

_ANCHOR = re.compile(r"licen[sc]e|public domain", re.I)
_END = re.compile(r"[.!?](?=\s+[A-Z\"(])|\n")
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
#: A sentence is read so far to either side of its anchor; longer ones are no notice of one sentence.
REACH = 400


class LicenseScanner:
    """Compares sentences with notices. ``most_changed`` is the share of a notice's words that may differ."""

    def __init__(self, notices: dict[str, str], most_changed: float) -> None:
        self.names, self.most = list(notices), most_changed
        self.words = [_WORD.findall(x.lower()) for x in notices.values()]
        known = [zstandard.ZstdCompressionDict(x.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in notices.values()]
        options = {"level": 19, "write_content_size": False}
        self.alone = zstandard.ZstdCompressor(**options)
        self.given = [zstandard.ZstdCompressor(dict_data=d, **options) for d in known]
        self.seen: dict[str, tuple | None] = {}

    def judge(self, sentence: str) -> tuple[str, int, str] | None:
        """(license, bytes saved, changed words) of the notice that saves most, if the wording confirms it.

        Notices that save equally are told apart by their wording.
        """
        if sentence not in self.seen:
            if len(self.seen) > 10_000:
                self.seen.clear()
            data, words = sentence.lower().encode(), _WORD.findall(sentence.lower())
            size = len(self.alone.compress(data))
            saved = [size - len(c.compress(data)) for c in self.given]
            best = None
            for i in sorted(range(len(saved)), key=lambda i: -saved[i])[:4]:
                steps = SequenceMatcher(None, self.words[i], words, autojunk=False).get_opcodes()
                # Words before and after the notice belong to the sentence around it.
                inner = [s for k, s in enumerate(steps) if s[0] != "equal" and not (s[0] == "insert" and k in (0, len(steps) - 1))]
                changed = sum(max(b - a, d - c) for _, a, b, c, d in inner)
                numbers = any(re.search("[0-9]", w) for _, a, b, c, d in inner for w in self.words[i][a:b] + words[c:d])
                if saved[i] > 0 and not numbers and changed <= self.most * len(self.words[i]) and (best is None or changed < best[0]):
                    text = "; ".join(f"{' '.join(self.words[i][a:b])} > {' '.join(words[c:d])}" for _, a, b, c, d in inner)
                    best = (changed, self.names[i], saved[i], text)
            self.seen[sentence] = best and best[1:]
        return self.seen[sentence]

    def scan(self, text: str) -> Iterator[tuple[int, int, str, int, str]]:
        """(start, stop, license, bytes saved, changed words) of each notice in the text."""
        done = 0
        for anchor in _ANCHOR.finditer(text):
            if anchor.start() < done:
                continue
            low = max(done, anchor.start() - REACH)
            ends = (m.end() for m in _END.finditer(text, low, anchor.start() + 1))
            start = max([low, *(e for e in ends if e <= anchor.start())])
            end = _END.search(text, anchor.end(), anchor.end() + REACH)
            stop = end.end() if end else min(len(text), anchor.end() + REACH)
            start += len(text[start:stop]) - len(text[start:stop].lstrip())
            stop = start + len(text[start:stop].rstrip())
            if found := self.judge(text[start:stop]):
                yield start, stop, *found
            done = stop


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, most_changed: float = 0.2) -> DataFrame:
    """One row per license notice: doc_id, start, stop (code points), license, saved (bytes) and changes.

    Whole texts are read; null or empty ones have no row. ``changes`` lists other wording as "notice > text".
    """
    notices = NOTICES if notices is None else notices
    names = ["doc_id", "start", "stop", "license", "saved", "changes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices, most_changed)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            rows = [(i, *found) for i, text in enumerate(texts) for found in scanner.scan(text or "")]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
            values = [pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(columns[0], pa.int64())), *values], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, stop long, license string, saved long, changes string"
    )
