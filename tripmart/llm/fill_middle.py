"""Rearrange texts so that a model learns to fill in their middle.

Two random cuts, always between words or lines, part a text into prefix, middle and
suffix.  The middle moves to the end, behind marks that name the parts.

The cuts are found on character classes: a byte's kind together with the kind before
it says whether a unit ends there.  A wavelet matrix over these classes counts units
and characters before any place, and bisection on the counts finds the place after the
k-th unit, for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import SPACE_CHARS
from tripmart.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text in one wavelet matrix, unless a single text is longer.
SLICE_BYTES = 4 * 2**20

# Kinds of bytes: a character's first one, its further ones, white space, line end.
_LETTER, _TAIL, _BLANK, _BREAK = range(4)
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x80:0xC0] = _TAIL
_KINDS[list(SPACE_CHARS.encode())] = _BLANK
_KINDS[ord("\n")] = _BREAK


def _classes(before: tuple[int, ...], here: tuple[int, ...]) -> list[int]:
    """Classes of bytes of a kind in ``here`` that follow one in ``before``."""
    return [4 * b + h for b in before for h in here]


_ANY = (_LETTER, _TAIL, _BLANK, _BREAK)
#: Classes of the bytes at which a new unit starts.
UNITS = {
    "word": _classes((_LETTER, _TAIL), (_BLANK, _BREAK)),
    "line": _classes((_BREAK,), _ANY),
}
_TAILS = _classes(_ANY, (_TAIL,))


def find_cuts(data: np.ndarray, ends: np.ndarray, draws: np.ndarray,
              unit: str = "word") -> tuple[np.ndarray, np.ndarray]:
    """Units of each text and, for each of its ``draws``, the characters before that cut.

    ``data`` holds UTF-8 texts one after the other, each up to its place in ``ends``.
    Draw ``d`` cuts a text of n units behind its first ``d % (n + 1)``.
    """
    starts = np.concatenate([[0], ends[:-1]])
    kinds = _KINDS[data]
    before = np.concatenate([[_BLANK], kinds[:-1]]).astype(np.uint8)
    before[starts[starts < ends]] = _BLANK
    matrix = WaveletMatrix(4 * before + kinds[:len(before)], 4)
    borders = UNITS[unit]
    skipped = matrix.count(borders, starts)
    units = matrix.count(borders, ends) - skipped + (ends > starts)

    wanted = draws % (units + 1)
    low, high = np.broadcast_to(starts, wanted.shape), np.broadcast_to(ends, wanted.shape)
    while (low < high).any():
        middle = (low + high) // 2
        behind = matrix.count(borders, np.minimum(middle + 1, ends)) - skipped >= wanted
        low, high = np.where(behind | (low == high), low, middle + 1), np.where(behind, middle, high)
    tails = matrix.count(_TAILS, low) - matrix.count(_TAILS, starts)
    return units, low - starts - tails


def _slices(ends: np.ndarray) -> Iterator[slice]:
    """Texts in turn, as many at once as fit into SLICE_BYTES, but at least one."""
    at = 0
    while at < len(ends):
        base = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        yield slice(at, upto)
        at = upto


def _cut_batch(text: pa.Array, draws: np.ndarray, unit: str) -> list[np.ndarray]:
    text = text.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets[1:] - offsets[0]
    found = []
    for part in _slices(ends):
        start = ends[part.start - 1] if part.start else 0
        units, cuts = find_cuts(data[start:ends[part.stop - 1]], ends[part] - start,
                                draws[:, part], unit)
        found.append(np.vstack([units, np.sort(cuts, axis=0)]))
    return list(np.hstack(found)) if found else [np.empty(0, np.int64)] * 3


def cuts(text: Column, first: Column, second: Column, unit: str = "word") -> Column:
    """``units`` of the text, and the characters before its two cuts, ``start`` and ``end``."""
    @F.arrow_udf("units long, start long, end long")
    def cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        draws = np.stack([d.to_numpy(zero_copy_only=False) for d in (first, second)])
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in _cut_batch(text, draws, unit)],
            ["units", "start", "end"])
    return cut(text, first, second)


def draws(key: Column, seed: int, n: int) -> list[Column]:
    """``n`` numbers of 32 bits, up to 8, from the hash of a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def move_middle(docs: DataFrame, unit: str = "word", percent: int = 50,
                suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """One row per input row: ``document`` (its columns), ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` as 'spm'
    (suffix, prefix, middle), the others as 'psm' (prefix, suffix, middle).  The rest is
    'plain' and unchanged, as are empty texts and texts that hold a mark.  A null text is
    empty.  Cuts depend on ``doc_id`` and ``seed`` alone; rows without an id share theirs.
    """
    text = F.coalesce("text", F.lit(""))
    one, two, chosen, order = draws(F.col("doc_id"), seed, 4)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (chosen % 100 >= percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    found = docs.select(F.struct("*").alias("document"), text.alias("text"), form.alias("form"),
                        cuts(text, one, two, unit).alias("cut"))
    start, end = F.col("cut.start").cast("int"), F.col("cut.end").cast("int")
    prefix = F.substring("text", F.lit(1), start)
    middle = F.substring("text", start + 1, end - start)
    suffix = F.substring("text", end + 1, F.char_length("text"))
    moved = F.col("form") != "plain"
    return found.select(
        "document", F.col("cut.units").alias("n"), "form",
        F.when(moved, F.col("cut.start")).alias("prefix_chars"),
        F.when(moved, F.col("cut.end") - F.col("cut.start")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(
            F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(
            F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
