"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns give the spans that always count. Generous ones propose more: the same data with other separators or
in disguise, as in ``name (at) example (dot) org``. Boosted trees, taught by what the strict patterns accept and
refuse in the same corpus, judge a proposal by its format and context, and a threshold from held-out examples decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import tidy, with_columns
from barwise.llm.trees import BoostedTrees
from barwise.sources.sinks import work_dir

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, stop: long, strict: boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

#: Generous patterns. Each part has a bounded length, so a search takes time in proportion to the text.
_LOOSE = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]{1,64} {0,2}(?:@|\(at\)|\[at\]|\{at\}) {0,2}[A-Za-z0-9-]{1,63}"
        r"(?: {0,2}(?:\.|\(dot\)|\[dot\]|\{dot\}|\[\.\]) {0,2}[A-Za-z0-9-]{2,63}){1,4}", re.I
    ),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)) ?[0-9]{1,3}){3}(?![\w.])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[._/][0-9]{4}){3}(?![\w.])"),
    "phone": re.compile(r"(?<![\w.+(-])(?:00[1-9][0-9]{0,2}[ .-])?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|[ .-][0-9])"),
}
_HINTS = {
    "email": re.compile(r"mail|contact|write|reach|schreib|correo|courriel|kontakt", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|adress", re.I),
    "card": re.compile(r"card|visa|master|credit|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|telefon|anruf|appel|llam", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = _NO_DIGIT.sub("", found)
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in re.findall("[0-9]+", found))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def strict_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, stop) of all strict matches, leftmost and not overlapping within a kind, valid or not.

    An address is found from its @ sign, so long runs of letters are read once.
    """
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            after = domain.end()
            yield "email", start, after
        else:
            after = max(after, at + 1)
        at = text.find("@", max(after, at + 1))
    if _DIGIT.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            for found in pattern.finditer(text):
                yield kind, *found.span()


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, stop) of generous matches; they may overlap each other and strict ones."""
    lower = text.lower() if "(" in text or "[" in text or "{" in text else ""
    # Without one of its separators a pattern can't match.
    for kind, signs in (("email", ("(at)", "[at]", "{at}")), ("ip", ("[.]", "(.)", "[dot]", "(dot)"))):
        if (kind == "email" and "@" in text) or any(x in lower for x in signs):
            yield from ((kind, *m.span()) for m in _LOOSE[kind].finditer(text))
    if _DIGIT.search(text):
        for kind in ("card", "phone"):
            yield from ((kind, *m.span()) for m in _LOOSE[kind].finditer(text))


def features(text: str, kind: str, start: int, stop: int) -> list[float]:
    """Format and context of a span. Signs that only strict matches have, such as + or @, aren't among them."""
    found, before, after = text[start:stop], text[max(0, start - 40) : start], text[stop : stop + 20]
    groups = re.findall("[0-9]+", found)
    sizes = [len(g) for g in groups] or [0]
    return [
        *[float(kind == k) for k in KINDS], float(valid(kind, found)), float(sum(sizes)), float(len(groups)), float(min(sizes)),
        float(max(sizes)), float(bool(_HINTS[kind].search(before))), float(before[-1:].isalnum()), float(after[:1].isalnum()),
        float(len(_DIGIT.findall(before))), float(len(_DIGIT.findall(after))), float(before[-1:] in ("$", "#", "=", "/", '"')),
    ]


@dataclass(frozen=True)
class SpanModel:
    """Judges proposals; ``thresholds`` has the least probability for each kind that may be accepted."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(x, y, test): features and answer of each strict match. Copies of a text are on the same side of the test."""
    for batch in batches:
        rows, answers, tests = [], [], []
        for text in batch.column("text").to_pylist():
            spans = list(strict_matches(text or ""))
            good = [s for s in spans if valid(s[0], text[s[1] : s[2]])]
            for kind, start, stop in spans:
                inside = any(k != kind and a < stop and start < b for k, a, b in good)
                rows.append(features(text, kind, start, stop))
                answers.append(valid(kind, text[start:stop]) and not (inside and kind == "card"))
                if kind != "phone" and text[start] in "0123456789":  # other numbers aren't phone numbers
                    rows.append(features(text, "phone", start, stop))
                    answers.append(False)
            if spans:
                tests += [zlib.crc32(text.encode()) % 5 == 0] * (len(rows) - len(tests))
        columns = [pa.array(rows, pa.list_(pa.float64())), pa.array(answers, pa.bool_()), pa.array(tests, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["x", "y", "test"])


def fit_span_model(docs: DataFrame, precision: float = 0.99) -> SpanModel | None:
    """Learns from the strict matches in all documents.

    Matches between which no question of the trees can tell are counted together, so what is fitted doesn't grow with
    the documents. A fifth of the texts sets each kind's threshold: the lowest at which ``precision`` of the accepted
    are right. Without examples of both answers there is no model, and nothing is added to the strict spans.
    """
    work_dir(docs.sparkSession)
    found = docs.select("text").mapInArrow(tidy(_examples), "x array<double>, y boolean, test boolean")
    found = found.groupBy("x", "y", "test").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    value = lambda i: F.get("x", F.lit(i))
    width, shares = len(features("", "email", 0, 0)), [i / 16 for i in range(16)]
    ranks = found.where("not test").agg(*[F.percentile(value(i), shares, F.col("n")) for i in range(width)]).first()
    if ranks[0] is None:
        return None
    cuts = [np.unique(np.floor(x)).tolist() for x in ranks]  # all features are whole numbers
    cell = F.array(*[F.size(F.filter(F.lit(c), lambda v, i=i: v < value(i))) for i, c in enumerate(cuts)])
    cells = found.groupBy(cell.alias("cell"), "y", "test").agg(F.min("x").alias("x"), F.sum("n").alias("n")).orderBy("cell", "y", "test").toPandas()
    x, y, n, test = np.stack(cells["x"]), cells["y"].to_numpy(float), cells["n"].to_numpy(float), cells["test"].to_numpy(bool)
    if len(set(y[~test])) < 2:
        return None
    trees = BoostedTrees().fit(x[~test], y[~test], n[~test], cuts)
    thresholds = {}
    for i, kind in enumerate(KINDS):
        own = test & (x[:, i] == 1)
        chances, which = np.unique(-trees.predict(x[own]), return_inverse=True)
        right = np.cumsum(np.bincount(which, y[own] * n[own], len(chances))) / np.cumsum(np.bincount(which, n[own], len(chances)))
        enough = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(-chances[enough[-1]])) if len(enough) else 2.0
    return SpanModel(trees, thresholds)


def find_spans(text: str, model: SpanModel | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, stop, strict) by kind and start. An accepted proposal overlaps no other span."""
    spans = [(k, a, b, True) for k, a, b in strict_matches(text) if valid(k, text[a:b])]
    more = [s for s in proposals(text) if not any(a < s[2] and s[1] < b for _, a, b, _ in spans)] if model else []
    if more:
        chances = model.trees.predict(np.array([features(text, *s) for s in more]))
        for i in np.argsort(-chances, kind="stable"):
            kind, start, stop = more[i]
            if chances[i] >= model.thresholds[kind] and not any(a < stop and start < b for _, a, b, _ in spans):
                spans.append((kind, start, stop, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, model: SpanModel | None, keep: list[str] | None = None) -> DataFrame:
    """Adds ``spans`` to rows with a ``text``: kind, start, stop (code points, stop exclusive) and strict.

    A null or empty text has an empty list. ``keep`` names the other columns that stay, all by default.
    """
    names = ("kind", "start", "stop", "strict")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("strict", pa.bool_())]))

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        return [pa.array([[dict(zip(names, s, strict=True)) for s in find_spans(x or "", model)] for x in texts], kind)]

    return with_columns(docs, find, f"spans {SPANS}", keep)


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Replaces every span in ``text`` by its kind in angle brackets; overlapping spans are replaced as one."""

    def clean(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for text in batch.column("text").to_pylist():
            parts, done = [], 0
            for kind, start, stop, _ in sorted(find_spans(text or "", model), key=lambda s: (s[1], -s[2])):
                if start >= done:
                    parts += [text[done:start], f"<{kind}>"]
                done = max(done, stop)
            texts.append("".join(parts) + text[done:] if parts else text)
        return [pa.array(texts, pa.string())]

    return with_columns(docs, clean, "text string").select(*docs.columns)
