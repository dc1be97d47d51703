"""A quality classifier from two views that teach each other.

One classifier reads a document's words, the other what is known of its page:
language, source, length, layout.  Both start from labelled documents.  In each
round, either view labels the unlabelled documents it is sure of, and the other
learns from them.  At the end both are calibrated on labelled documents that
neither has learned from, and combined into one score for every document.

Of the labelled documents up to MAX_LABELLED, chosen by hash, are used.  All unlabelled
ones take part: Spark tasks add up what they say about the next step of each fit, and only
these sums reach the driver.  However many they are, together they weigh no more than the
labelled documents, so that a view's mistakes can't drown what is known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import saved

MAX_LABELLED = 20_000
#: Terms of the text view, those that best tell labelled documents apart.
MAX_TERMS = 250
#: Likelihood ratio (twice its logarithm) by which a term must tell the classes apart.
MIN_EVIDENCE = 15.0
ROUNDS = 3
#: Steps of each fit in a round, at most; every step reads the unlabelled documents once.
STEPS = 4
#: Tasks that add up the sums of all others.
ADDERS = 8
#: A view labels documents for the other one from this certainty on.
CONFIDENT = 0.97
KEEP_FROM = 0.5

LANGUAGES = ("en", "de", "fr", "es")
SOURCE_BUCKETS = 16
_LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD_BYTES = bytes(b for b in range(256) if b > 127 or chr(b).isalnum())
_MARKS, _DIGITS, _UPPER = b"#*$%&|<>", b"0123456789", bytes(range(65, 91))


def terms(text: bytes) -> set[bytes]:
    """The text's distinct lower-case words and runs of other characters."""
    return set(text.translate(_LOWER_WORDS).split()) | set(text.translate(None, _WORD_BYTES).split())


def page_features(text: bytes, lang: str | None, source: str | None, n_chars: float) -> list[float]:
    """The page view: length, layout, language and source."""
    size = len(text) + 1
    share = [(len(text) - len(text.translate(None, chars))) / size
             for chars in (_MARKS, _DIGITS, _UPPER)]
    lines, spaces = text.count(b"\n") + 1, text.count(b" ") + 1
    bucket = sum((source or "").encode()) % SOURCE_BUCKETS
    return [
        np.log1p(n_chars if n_chars == n_chars else len(text)), np.log(lines),
        np.log(size / lines), np.log(size / spaces), *(np.log(s + 1e-3) for s in share),
        *(float(lang == x) for x in LANGUAGES), *(float(k == bucket) for k in range(SOURCE_BUCKETS))]


def _apply(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x.astype(np.float32) @ w[:-1].astype(np.float32) + w[-1], -30, 30)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant."""
    w = np.zeros(x.shape[1] + 1)
    penalty = np.r_[np.full(len(w) - 1, ridge), 1e-3]
    for _ in range(12):
        slope, curve = -penalty * w, np.diag(penalty)
        for at in range(0, len(x), 2048):
            part = np.hstack([x[at:at + 2048], np.ones((len(x[at:at + 2048]), 1))])
            p = _chance(np.clip(part @ w, -30, 30))
            slope += part.T @ (y[at:at + 2048] - p)
            curve += (part * (p * (1 - p) + 1e-6)[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))


@dataclass
class Model:
    """Both views and how they combine; without views every document is good."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    text: np.ndarray | None = None
    page: np.ndarray | None = None
    text_scale: np.ndarray | None = None
    page_scale: np.ndarray | None = None
    both: np.ndarray | None = None

    def text_matrix(self, found: Sequence[Sequence[int]]) -> np.ndarray:
        """A row for each document, 1 at the places of the vocabulary's terms it has."""
        x = np.zeros((len(found), len(self.vocabulary)), np.uint8)
        for row, places in zip(x, found):
            row[places] = 1
        return x

    def score(self, x_text: np.ndarray, x_page: np.ndarray) -> tuple[np.ndarray, ...]:
        """Chances of being good by text, by page and by both."""
        if self.both is None:
            return (np.ones(len(x_text)),) * 3
        views = np.stack([_apply(x_text, self.text), _apply(x_page, self.page)], axis=1)
        return (_chance(_apply(views[:, :1], self.text_scale)),
                _chance(_apply(views[:, 1:], self.page_scale)), _chance(_apply(views, self.both)))


VIEWS = ("text", "page")


def newton_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Rows, slope and curvature of the fit of ``w`` to labels ``y``; sums of parts add up."""
    total = np.zeros(1 + len(w) + len(w) ** 2)
    for at in range(0, len(x), 2048):
        part = np.hstack([x[at:at + 2048], np.ones((len(x[at:at + 2048]), 1))]).astype(np.float32)
        p = _chance(np.clip(part @ w, -30, 30))
        curve = (part * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ part
        total += np.concatenate([[len(part)], part.T @ (y[at:at + 2048] - p), curve.ravel()])
    return total


def _taught(teacher: Model, pupil: Model, views: dict[str, np.ndarray]) -> np.ndarray:
    """The sums of both views' fits to the labels that the other view is sure of."""
    chances = dict(zip(VIEWS, teacher.score(*views.values())))
    sums = []
    for name, other in (VIEWS, VIEWS[::-1]):
        sure = np.abs(chances[other] - 0.5) >= CONFIDENT - 0.5
        sums.append(newton_sums(views[name][sure], (chances[other][sure] > 0.5).astype(float),
                                getattr(pupil, name)))
    return np.concatenate(sums)


def co_train(model: Model, x_text: np.ndarray, x_page: np.ndarray, y: np.ndarray,
             unlabelled: Callable[[Callable[[dict[str, np.ndarray]], np.ndarray]], np.ndarray],
             rounds: int = ROUNDS) -> Model:
    """Fit both views to labelled rows (``y`` is 1 or 0) and to what they teach each other.

    ``unlabelled`` applies a function to parts of the unlabelled rows' views and adds up
    the results.
    """
    held = np.arange(len(y)) % 4 == 3
    if min(np.unique(y[held]).size, np.unique(y[~held]).size) < 2:
        return model
    views = {"text": x_text, "page": x_page}

    def calibrated(fitted: Model) -> Model:
        """With the meaning of the views' outputs, from rows that neither has learned from."""
        outputs = [_apply(views[name][held], getattr(fitted, name))[:, None] for name in VIEWS]
        return replace(fitted, text_scale=logistic(outputs[0], y[held]), page_scale=logistic(
            outputs[1], y[held]), both=logistic(np.hstack(outputs), y[held]))

    model = calibrated(replace(model, **{n: logistic(x[~held], y[~held]) for n, x in views.items()}))
    for _ in range(rounds):
        teacher = pupil = model
        for _ in range(STEPS):
            found, changed = unlabelled(lambda part: _taught(teacher, pupil, part)), 0.0
            fitted = {}
            for name, x in views.items():
                w = getattr(pupil, name)
                size = 1 + len(w) + len(w) ** 2
                mine, found = found[:size], found[size:]
                known = newton_sums(x[~held], y[~held], w)
                sums = known + mine * min(1.0, known[0] / max(1.0, mine[0]))
                penalty = np.r_[np.ones(len(w) - 1), 1e-3]
                step = np.linalg.solve(sums[1 + len(w):].reshape(len(w), -1) + np.diag(penalty),
                                       sums[1:1 + len(w)] - penalty * w)
                fitted[name], changed = w + step, max(changed, np.abs(step).max())
            pupil = replace(pupil, **fitted)
            if changed < 0.01:
                break
        model = calibrated(pupil)
    return model


def good_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``good`` (1.0 or 0.0): of good quality and not toxic.

    Of several labels for a document the worst holds; incomplete ones are left out.
    """
    return (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0))
                                     .cast("double")).alias("good"))
    )


def _page_columns(docs: DataFrame) -> list[Column]:
    """Text and page columns, null where the table lacks one."""
    kinds = {"text": "string", "lang": "string", "source": "string", "n_chars": "double"}
    return [(F.col(c) if c in docs.columns else F.lit(None)).cast(kind) for c, kind in kinds.items()]


def _per_document(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series,
                  read: Callable[[bytes], object]) -> tuple[list, list[list[float]]]:
    raw = [(t or "").encode() for t in text]
    return [read(t) for t in raw], [
        page_features(*x) for x in zip(raw, lang, source, n_chars.astype(float))]


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [x for chunk in column.chunks for x in chunk.to_numpy(zero_copy_only=False)]


def _scorer(docs: DataFrame, model: Model, kind: str,
            made: Callable[[list, list[list[float]]], dict]) -> Column:
    """What ``made`` gives for the places of a document's terms and its page view."""
    @F.pandas_udf(kind)
    def measure(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(made(*_per_document(text, lang, source, n_chars, lambda t: [
            model.vocabulary[w] for w in model.vocabulary.keys() & terms(t)])))
    return measure(*_page_columns(docs))


def _added(views: DataFrame, model: Model,
           measure: Callable[[dict[str, np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all parts of the table of views."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                total = total + measure({
                    "text": model.text_matrix(part.column("places").to_pylist()),
                    "page": np.array(part.column("page").to_pylist())})
        yield from _sum_row(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _sum_row(sum((np.frombuffer(x.as_py()) for b in batches for x in b.column("sums")), 0.0))

    rows = views.mapInArrow(each, "sums binary").repartition(ADDERS).mapInArrow(add, "sums binary").collect()
    return sum(np.frombuffer(r.sums) for r in rows)


def _sum_row(total: np.ndarray | float) -> Iterator[pa.RecordBatch]:
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """The model learned from ``labels`` (``doc_id``, ``good``) and all unlabelled documents.

    Of several rows for a labelled document one is used.
    """
    columns = [c.alias(n) for c, n in zip(_page_columns(docs), ("text", "lang", "source", "n_chars"))]
    docs = docs.select("doc_id", *columns)
    # Two numbers for each of MAX_LABELLED documents.
    chosen = F.broadcast(saved(labels.select("doc_id", "good").orderBy(
        F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(MAX_LABELLED), "co-training-labels"))

    @F.pandas_udf("terms array<binary>, page array<double>")
    def measure(text: pd.Series, lang: pd.Series, source: pd.Series,
                n_chars: pd.Series) -> pd.DataFrame:
        found, page = _per_document(text, lang, source, n_chars, lambda t: list(terms(t)))
        return pd.DataFrame({"terms": found, "page": page})

    once = docs.join(chosen, "doc_id").groupBy("doc_id", "good").agg(
        F.min(F.struct("text", "lang", "source", "n_chars")).alias("d")).select("doc_id", "good", "d.*")
    sample = saved(once.select("doc_id", "good", measure(*_page_columns(once)).alias("m")).select(
        "doc_id", "good", "m.*"), "co-training")
    counts = {r.good: r.n for r in sample.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return Model()

    # The likelihood ratio of one rate for each class against one rate for both.
    good, bad, rows = counts[1.0], counts[0.0], counts[0.0] + counts[1.0]

    def gain(n: Column, of: int, share: Column) -> Column:
        return F.when(n > 0, n * F.log(n / (of * share))).otherwise(0.0)

    share = (F.col("in_good") + F.col("in_bad")) / rows
    evidence = 2 * sum((
        gain(F.col("in_good"), good, share), gain(F.col("in_bad"), bad, share),
        gain(good - F.col("in_good"), good, 1 - share), gain(bad - F.col("in_bad"), bad, 1 - share)),
        F.lit(0.0))
    best = (
        sample.select("good", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.sum("good").alias("in_good"), F.sum(1 - F.col("good")).alias("in_bad"))
        .withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).select("term").collect()
    )
    model = Model({bytes(r.term): i for i, r in enumerate(best)})
    known = F.array(*(F.lit(w) for w in model.vocabulary)).cast("array<binary>")
    # Places instead of terms keep the collected rows small.
    places = F.transform(F.array_intersect("terms", known), lambda t: F.array_position(known, t) - 1)
    rows = (sample.select("doc_id", "good", F.col("page").cast("array<float>").alias("page"),
                          places.alias("places")).orderBy("doc_id").toArrow())
    others = docs.join(chosen, "doc_id", "left_anti")
    views = saved(others.select(_scorer(
        others, model, "places array<int>, page array<float>",
        lambda found, page: {"places": found, "page": page}).alias("v")).select("v.*"), "co-training-views")

    def unlabelled(measure: Callable[[dict[str, np.ndarray]], np.ndarray]) -> np.ndarray:
        nothing = measure({"text": np.zeros((0, len(model.vocabulary))), "page": np.zeros(
            (0, len(rows["page"][0])))})
        return nothing + _added(views, model, measure)

    return co_train(model, model.text_matrix(_lists(rows["places"])), np.stack(_lists(rows["page"])),
                    rows["good"].to_numpy().astype(float), unlabelled)


def classify(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per input row: ``document`` (its columns), ``text_score``, ``page_score``,
    ``score`` (the chance of being good) and ``kept``.

    Null texts and page columns count as empty or unknown.  Where the labels lack one of
    the classes, nothing can be learned and every document is kept.
    """
    model = fit(docs, labels)

    score = _scorer(
        docs, model, "text_score double, page_score double, score double",
        lambda found, page: dict(zip(("text_score", "page_score", "score"), model.score(
            model.text_matrix(found), np.array(page)))))
    return docs.select(F.struct("*").alias("document"), score.alias("s")).select(
        "document", "s.*", (F.col("s.score") >= keep_from).alias("kept"))
