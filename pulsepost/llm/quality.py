"""Score the quality of documents with a kernel classifier over text statistics.

Random Fourier features turn a handful of statistics of each text into an
approximation of a Gaussian kernel. Ridge regression on them needs only the
normal equations, which every partition sums over its own labelled rows. An
isotonic curve, fitted on labelled rows that the regression did not see, turns
its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.tables import stored
from pulsepost.llm.words import Words, blocks

STATISTICS = (
    "log_words", "log_word_bytes", "capitals", "digits", "stops", "symbols", "beyond_ascii",
    "lone_symbols", "symbol_endings", "distinct_words", "line_breaks",
)
#: Random features, the kernel's width in standard deviations, and the ridge penalty.
FEATURES, WIDTH, RIDGE = 256, 3.0, 1.0
#: Steps of the calibration curve, and the most partial sums sent to the driver.
STEPS, SUMS = 400, 32

_BYTES = np.arange(256)
_ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in _BYTES])
_CLASSES = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "stops": np.isin(_BYTES, np.frombuffer(b".,;:!?", np.uint8)),
    "symbols": ~_ALNUM & (_BYTES > 32) & ~np.isin(_BYTES, np.frombuffer(b".,;:?'\"()-", np.uint8)),
    "beyond_ascii": _BYTES >= 128,
    "line_breaks": _BYTES == 10,
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text; all zero for a text without words."""
    words = Words(texts)
    n, counts = len(texts), words.counts()
    if not len(words):
        return np.zeros((n, len(STATISTICS)))
    length = np.maximum(np.diff(words.texts), 1)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    some = np.maximum(counts, 1)
    codes = words.codes()
    ends = _CLASSES["symbols"][words.data[words.end - 1]] | (words.data[words.end - 1] == ord("!"))
    lone = (words.end - words.begin == 1) & ~_ALNUM[words.data[words.begin]]
    out = {
        "log_words": np.log1p(counts),
        "log_word_bytes": np.log1p(length / some),
        "lone_symbols": per_text(lone, words.bounds) / some,
        "symbol_endings": per_text(ends, words.bounds) / some,
        "distinct_words": np.array([len(np.unique(codes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])]) / some,
    }
    for name, member in _CLASSES.items():
        out[name] = np.sqrt(per_text(member[words.data], words.texts) / length)
    return np.column_stack([out[name] for name in STATISTICS]) * (counts > 0)[:, None]


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in blocks(batches):
        values = text_statistics(rows.column("text"))
        yield pa.record_batch(
            {"doc_id": rows.column("doc_id"), "statistics": pa.FixedSizeListArray.from_arrays(pa.array(values.reshape(-1)), len(STATISTICS)).cast(pa.list_(pa.float64()))}
        )


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each whole text, a row for each input row. Null counts as empty."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(_measured, "doc_id long, statistics array<double>"), "statistics")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Everything needed to score statistics; small, and sent to the tasks with the job."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.spread @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack((waves, np.ones(len(waves))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``values``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            total = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.concatenate([np.full(int(n), value) for value, _, n in pools])


def fitted(statistics: DataFrame, labels: DataFrame, seed: int = 17) -> QualityModel:
    """Fit on the rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) that have statistics.

    Three of four labelled documents fit the regression, the others the
    calibration. Null labels are left out. Without labels every score is 0.5.
    """
    size = len(STATISTICS)
    random = np.random.default_rng(seed)
    waves, shifts = random.normal(size=(size, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES)
    moments = statistics.select(*(f(F.col("statistics")[k]) for k in range(size) for f in (F.avg, F.stddev_pop))).first()
    moments = np.array([x or 0.0 for x in moments]).reshape(size, 2)
    model = QualityModel(moments[:, 0], np.where(moments[:, 1] > 1e-9, moments[:, 1], 1.0), waves, shifts, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    known = stored(
        statistics.join(labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality")).where("quality IS NOT NULL"), "doc_id")
        .select("statistics", "quality", F.expr("pmod(xxhash64(doc_id), 4) = 0").alias("calibrates")),
        "labelled",
    )

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for rows in batches:
            if rows.num_rows:
                x = model.features(_matrix(rows.column("statistics")))
                left += x.T @ x
                right += x.T @ rows.column("quality").to_numpy()
        yield pa.record_batch({"left": [left.tobytes()], "right": [right.tobytes()]})

    sums = known.where("NOT calibrates").select("statistics", "quality").coalesce(SUMS).mapInArrow(summed, "left binary, right binary").collect()
    if not sums:
        return model
    left = sum(np.frombuffer(row.left).reshape(FEATURES + 1, FEATURES + 1) for row in sums)
    right = sum(np.frombuffer(row.right) for row in sums)
    if not left[-1, -1]:
        return model
    model = QualityModel(model.mean, model.spread, waves, shifts, np.linalg.solve(left + RIDGE * np.eye(FEATURES + 1), right), model.steps, model.chances)

    def stepped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                raw = np.clip(model.raw(_matrix(rows.column("statistics"))), -0.5, 1.5)
                yield pa.record_batch({"step": np.round((raw + 0.5) / 2 * STEPS).astype(np.int32), "quality": rows.column("quality")})

    curve = known.where("calibrates").select("statistics", "quality").mapInArrow(stepped, "step int, quality double").groupBy("step").agg(F.avg("quality"), F.count("*")).orderBy("step").collect()
    if not curve:
        return QualityModel(model.mean, model.spread, waves, shifts, model.weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    step, share, count = (np.array(x, float) for x in zip(*curve))
    # A row of each label at the far ends keeps the chances off 0 and 1.
    chances = isotonic(np.concatenate(([0.0], share, [1.0])), np.concatenate(([1.0], count, [1.0])))
    return QualityModel(model.mean, model.spread, waves, shifts, model.weights, np.concatenate(([-0.5], step / STEPS * 2 - 0.5, [1.5])), chances)


def scored(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and its ``score`` between 0 and 1; higher means better quality."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": model.scores(_matrix(rows.column("statistics")))})

    return statistics.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")


def good_documents(documents: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The rows of ``documents`` whose quality scores at least ``least``, learned from ``labels``."""
    model = fitted(measured(documents), labels)

    def good(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            yield rows.filter(pa.array(model.scores(text_statistics(rows.column("text"))) >= least))

    # Spark can't hand columns with a dot in their name to Python, so they go by plain ones.
    plain = documents.toDF(*(c if c == "text" else f"column{k}" for k, c in enumerate(documents.columns)))
    return plain.mapInArrow(good, plain.schema).toDF(*documents.columns)
