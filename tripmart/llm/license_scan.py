"""Find license statements with ordered signature rules.

Texts become lower-case words with single spaces.  A rule's pattern runs only where
its keyword occurs.  Of overlapping detections the one with the better priority
stays, and a detection inside another's words is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.license_rules import Rule, rules

#: Phrases that always count, wherever their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: ASCII characters that separate words, as spaces; A-Z in lower case.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    weight: float


@cache
def _by_keyword() -> list[tuple[str, list[tuple[int, Rule]]]]:
    numbered = sorted(enumerate(rules()), key=lambda x: x[1].keyword)
    return [(k, list(g)) for k, g in groupby(numbered, key=lambda x: x[1].keyword)]


def detect(text: str) -> list[Detection]:
    """Detections in a normalised text that survive suppression, in the order of their places."""
    tried = sorted(x for keyword, group in _by_keyword() if keyword in text for x in group)
    kept: list[Detection] = []
    for _, rule in tried:
        for m in rule.pattern.finditer(text):
            # Those kept don't overlap, so only the last that starts before this one's end can.
            at = bisect_left(kept, (m.end(),))
            if not at or kept[at - 1].end <= m.start():
                kept.insert(at, Detection(m.start(), m.end(), rule.label, rule.weight))
    return kept


def _words_before(text: str, places: Iterable[int]) -> Iterator[int]:
    """Number of spaces before each of some ascending places."""
    words = last = 0
    for at in places:
        words += text.count(" ", last, at)
        last = at
        yield words


def phrase_places(text: str) -> list[tuple[int, str]]:
    """First word (from 0) and label of every base phrase, overlapping ones too."""
    padded, found = f" {text} ", []
    for phrase, label in PHRASES.items():
        places = (m.start() for m in re.finditer(f"(?= {phrase} )", padded))
        found += [(word, label) for word in _words_before(padded, places)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            words = (text or b"").translate(_WORDS).split()
            plain = b" ".join(words).decode()
            base, found = phrase_places(plain), detect(plain)
            base_labels = {label for _, label in base}
            places = [{"label": d.label, "first_word": word, "n_words": plain.count(" ", d.start, d.end) + 1}
                      for d, word in zip(found, _words_before(plain, (d.start for d in found)))]
            made.append((
                len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                ",".join(sorted(base_labels)),
                ",".join(sorted(base_labels | {d.label for d in found})),
                max([0.6 * bool(base), *(d.weight for d in found)]), places))
        columns = list(zip(*made)) or [()] * 8
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, _TYPES))], _NAMES)


_PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
_TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(_PLACE)]
_NAMES = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
          "score", "detections"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, the base phrases (``n_base``,
    ``first_word``, ``last_word``, ``base_labels``), all ``labels``, ``score`` (the surest
    statement's weight, 0 without any) and ``detections`` with their places in words.

    Words are runs of ASCII letters, digits and all other non-ASCII characters.  Null
    texts count as empty; labels are comma-joined and sorted, empty where none is found.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, "
        "detections array<struct<label: string, first_word: long, n_words: long>>")
