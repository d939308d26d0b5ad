"""Document quality from raw bytes, by a small convolutional network in numpy.

Filters three bytes wide slide over the whole text. Their responses are averaged
in overlapping chunks, a second layer judges every chunk, and the strongest
response of each unit over all chunks gives one probability. A byte enters
through one of a few channels, so a filter's response to every possible triple
fits a small table, and scoring costs one lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import batch_bytes, documents, id_and_text, slices

#: Most training rows of each label; they are those with the smallest hashed ids.
TRAIN_ROWS = 250
#: Training reads a longer text at this many places, evenly spread from its start to its end, and as many
#: characters at each. (Every text is scored whole.)
TRAIN_PLACES, TRAIN_CHARS = 12, 500
#: A score from here on counts as good.
THRESHOLD = 0.3
#: Bytes between chunk starts; a chunk covers two such steps.
STEP = 32
FILTERS, UNITS, EPOCHS = 12, 8, 150

#: Channels: 0 other, 1 a-z, 2 A-Z, 3 digits, 4 space, 5 line break, 6 beyond ASCII,
#: then one for each of these marks.
MARKS = b".,!|#$%&*"
CHANNELS = 7 + len(MARKS)
_CHANNEL = np.zeros(256, dtype=np.int32)
_CHANNEL[97:123], _CHANNEL[65:91], _CHANNEL[48:58] = 1, 2, 3
_CHANNEL[32], _CHANNEL[10], _CHANNEL[128:] = 4, 5, 6
_CHANNEL[list(MARKS)] = np.arange(7, CHANNELS)


def _triples(starts: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(triple code of each byte, first byte of each step, first step of each text plus the total).

    Texts lie end to end, each padded to at least one step with channel 0.
    """
    sizes = np.diff(starts)
    padded = np.maximum(sizes, 1) + 2
    offsets = np.concatenate([[0], np.cumsum(padded)])
    channel = np.zeros(offsets[-1], dtype=np.int32)
    channel[np.arange(len(raw)) + np.repeat(offsets[:-1] - starts[:-1], sizes)] = _CHANNEL[raw]
    code = channel.copy() * CHANNELS**2
    code[:-1] += channel[1:] * CHANNELS
    code[:-2] += channel[2:]
    steps = -(-padded // STEP)
    first = np.concatenate([[0], np.cumsum(steps)])
    begin = np.repeat(offsets[:-1] - first[:-1] * STEP, steps) + np.arange(first[-1]) * STEP
    return code, begin, first


def _chunks(sums: np.ndarray, width: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Averages over each step and the one behind it in the same text."""
    total, size = sums.copy(), width.astype(np.float32)
    inner = np.ones(len(sums), dtype=bool)
    inner[first[1:] - 1] = False
    inner = np.flatnonzero(inner)
    total[inner] += sums[inner + 1]
    size[inner] += width[inner + 1]
    return total / size[:, None]


class ByteNetwork:
    """The network's weights, with training and scoring."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "kernel": draw.normal(0, 0.5, (3, CHANNELS, FILTERS)), "shift": np.zeros(FILTERS),
            "mixing": draw.normal(0, 0.7, (FILTERS, UNITS)), "level": np.zeros(UNITS),
            "out": draw.normal(0, 0.3, UNITS), "bias": np.zeros(1)}

    def _responses(self) -> np.ndarray:
        """Every filter's response to every possible triple, before the cut at 0."""
        a, b, c = self.weights["kernel"]
        return (a[:, None, None] + b[None, :, None] + c[None, None, :]
                + self.weights["shift"]).reshape(-1, FILTERS)

    def fit(self, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> ByteNetwork:
        """Minimise the weighted log loss by gradient descent with adaptive steps."""
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        code, begin, first = _triples(starts, np.frombuffer(b"".join(texts), dtype=np.uint8))
        used, column = np.unique(code, return_inverse=True)
        width = np.diff(np.append(begin, len(code)))
        counts = np.bincount(np.repeat(np.arange(len(begin)), width) * len(used) + column,
                             minlength=len(begin) * len(used)).reshape(len(begin), -1).astype(np.float32)
        counts = _chunks(counts, width, first)
        weight = weight / weight.sum()
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        docs = np.arange(len(texts))
        channels = np.stack([used // CHANNELS**2, used // CHANNELS % CHANNELS, used % CHANNELS])
        for epoch in range(1, EPOCHS + 1):
            w = self.weights
            before = self._responses()[used]
            hidden = counts @ np.maximum(before, 0).astype(np.float32)
            judged = hidden @ w["mixing"] + w["level"]
            top = np.maximum.reduceat(judged, first[:-1], axis=0)
            pooled = np.maximum(top, 0)
            error = (_sigmoid(pooled @ w["out"] + w["bias"]) - labels) * weight
            # The gradient reaches only the chunk that gave each maximum.
            back = error[:, None] * w["out"] * (top > 0)
            peak = judged == np.repeat(top, np.diff(first), axis=0)
            spread = peak * np.repeat(back / np.add.reduceat(peak, first[:-1], axis=0, dtype=float),
                                      np.diff(first), axis=0)
            to_filters = counts.T @ (spread @ w["mixing"].T).astype(np.float32) * (before > 0)
            kernel = np.zeros_like(w["kernel"])
            for i in range(3):
                np.add.at(kernel[i], channels[i], to_filters)
            slopes = {"kernel": kernel + 1e-4 * w["kernel"], "shift": to_filters.sum(0),
                      "mixing": hidden.T @ spread + 1e-4 * w["mixing"], "level": spread.sum(0),
                      "out": pooled[docs].T @ error + 1e-4 * w["out"], "bias": np.array([error.sum()])}
            for k, slope in slopes.items():
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w[k] = w[k] - 0.03 * (mean / (1 - 0.9**epoch)) / (
                    np.sqrt(square / (1 - 0.999**epoch)) + 1e-8)
        return self

    def score(self, starts: np.ndarray, raw: np.ndarray) -> np.ndarray:
        """The probability of good quality of each text; the texts lie end to end in ``raw``."""
        code, begin, first = _triples(starts, raw)
        table = np.maximum(self._responses(), 0).astype(np.float32)
        sums = np.add.reduceat(table[code], begin, axis=0)
        hidden = _chunks(sums, np.diff(np.append(begin, len(code))), first)
        judged = hidden @ self.weights["mixing"] + self.weights["level"]
        pooled = np.maximum(np.maximum.reduceat(judged, first[:-1], axis=0), 0)
        return _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork | None:
    """Fit the network on at most ``TRAIN_ROWS`` labelled rows of each class; None without any."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out())
             .select("doc_id", "quality").dropna().distinct())
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    # The rows are chosen by their ids alone; only the chosen texts are read.
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = {r["doc_id"]: r["quality"] for label in totals for r in
              present.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(TRAIN_ROWS).collect()}
    size = F.length("text")
    places = F.transform(F.sequence(F.lit(0), F.lit(TRAIN_PLACES - 1)), lambda i: F.substring(
        "text", (F.lit(1) + i * (size - TRAIN_CHARS) / (TRAIN_PLACES - 1)).cast("int"), F.lit(TRAIN_CHARS)))
    read = F.when(size <= TRAIN_PLACES * TRAIN_CHARS, F.col("text")).otherwise(F.array_join(places, ""))
    sample = (docs.where(F.col("doc_id").isin(list(chosen))).groupBy("doc_id").agg(F.min(read).alias("text"))
              .where("text is not null").orderBy("doc_id").collect()) if chosen else []
    if not sample:
        return None
    answers = np.array([chosen[r["doc_id"]] for r in sample], dtype=float)
    # Each class weighs as much as it does among all labelled rows.
    weight = np.array([totals[int(a)] / (answers == a).sum() for a in answers])
    return ByteNetwork().fit([r["text"].encode() for r in sample], answers, weight)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs`` (columns doc_id and text).

    ``labels`` has doc_id and quality (1 good, 0 bad; other values are ignored).
    A null text counts as empty. Without labelled rows every score is 0.5.
    Repeated rows are scored each for itself, and other columns are ignored.
    """
    network = train_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1 << 20):
            starts, raw = batch_bytes(part.column("text"))
            score = np.full(len(part), 0.5) if network is None else network.score(starts, raw)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return (id_and_text(docs).mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    return score_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
