"""Benchmark passages in documents, found in a latent semantic space.

Short passages become TF-IDF vectors over hashed words. A randomised singular
value decomposition, summed by the tasks, gives a few latent directions; passages
whose direction is close to a benchmark item's are candidates. The longest common
subsequence of words, and the item's closing words, then tell copies and
paraphrases from texts on the same matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import U64, batch_bytes, documents, id_and_text, slices, word_hashes

#: Hashed word features, latent directions, and passes over the documents that sharpen them.
FEATURES, RANK, PASSES = 4096, 96, 2
#: Words in a passage, and words from one searched passage to the next.
PASSAGE, STEP = 24, 6
#: The least cosine of a candidate.
COSINE = 0.5
#: The share of an item's words that must recur in order; less will do if its closing words recur too.
COPIED, PARAPHRASED = 0.75, 0.55
CLOSING_WORDS = 6
#: Benchmark items that the tasks hold at once; more are searched in further blocks.
BLOCK_ITEMS = 5000


def _features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = word_hashes(*batch_bytes(part.column("text")), lower=True)
    return hashes, first


def _summed(rows: DataFrame, columns: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """The sum over all texts of a FEATURES x ``columns`` matrix that ``add`` fills."""
    blocks = 64

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, columns))
        for part in slices(batches, max_bytes=1 << 19):
            hashes, first = _features(part)
            add(total, (hashes % U64(FEATURES)).astype(np.int64), first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(blocks), pa.int32()),
             pa.array([b.tobytes() for b in np.split(total, blocks)], pa.binary())], ["block", "part"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["block", "part"])

    shape = "block int, part binary"
    total = np.zeros((FEATURES, columns))
    for row in rows.mapInArrow(fill, shape).repartition("block").mapInArrow(merge, shape).collect():
        size = FEATURES // blocks
        total[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["part"]).reshape(size, columns)
    return total


def _passages(first: np.ndarray) -> np.ndarray:
    """The passage number of every word when texts are cut end to end."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    base = np.concatenate([[0], np.cumsum(-(-np.diff(first) // PASSAGE))])
    return base[owner] + (np.arange(len(owner)) - first[owner]) // PASSAGE


def latent_directions(rows: DataFrame) -> np.ndarray:
    """FEATURES x RANK: each hashed word's weight times its place in the latent space, all directions alike."""
    def count(total: np.ndarray, feature: np.ndarray, first: np.ndarray) -> None:
        seen = np.unique(_passages(first) * FEATURES + feature) % FEATURES
        total[:, 0] += np.bincount(seen, minlength=FEATURES)

    found = _summed(rows, 1, count)[:, 0]
    weight = np.log((found.max() + 1) / (found + 1)) + 0.1
    space = np.random.default_rng(11).normal(size=(FEATURES, RANK))
    for _ in range(PASSES):
        table = (weight[:, None] * space).T.astype(np.float32)

        def project(total: np.ndarray, feature: np.ndarray, first: np.ndarray, table: np.ndarray = table) -> None:
            if len(feature) == 0:
                return
            passage = _passages(first)
            begin = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
            # The passages' numbers without gaps, and one direction at a time, which stays in the cache.
            passage = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(feature))))
            for i in range(RANK):
                image = np.add.reduceat(table[i][feature], begin)
                total[:, i] += np.bincount(feature, image[passage], minlength=FEATURES) * weight

        space, power, _ = np.linalg.svd(_summed(rows, RANK, project), full_matrices=False)
    # Directions that most passages share (a language, say) would make all of them alike; weigh all the same.
    scale = np.where(power > 1e-9 * power.max(), 1 / np.sqrt(np.maximum(power, 1e-300)), 0)
    return weight[:, None] * space * scale


def common_subsequence(a: list, b: list) -> int:
    """The length of the longest common subsequence, one bit for each element of ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        match = row & places.get(y, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _vectors(table: np.ndarray, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Unit vectors of the word ranges."""
    sums = np.zeros((len(hashes) + 1, RANK))
    np.cumsum(table[(hashes % U64(FEATURES)).astype(np.int64)], axis=0, out=sums[1:])
    return _unit(sums[high] - sums[low])


def _windows(table: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first word, unit vector) of a passage at every STEP words of each text, cut off at its end."""
    size = np.diff(first)
    blocks = -(-size // STEP)
    end = np.cumsum(blocks)
    text = np.repeat(np.arange(len(size)), blocks)
    block = np.arange(len(text))
    start = (block - (end - blocks)[text]) * STEP
    sums = np.zeros((RANK, len(text) + 1))
    feature = (hashes % U64(FEATURES)).astype(np.int64)
    for i in range(RANK if len(text) else 0):
        np.cumsum(np.add.reduceat(table[:, i].astype(np.float32)[feature], first[text] + start),
                  dtype=np.float64, out=sums[i, 1:])
    # A last passage may be short, but no text ends with one that another holds in full.
    used = np.flatnonzero((start == 0) | (start + PASSAGE < size[text] + STEP))
    text, start = text[used], start[used]
    out = sums[:, np.minimum(used + PASSAGE // STEP, end[text])] - sums[:, used]
    return text, first[text] + start, _unit(out.T)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _starts(length: int) -> list[int]:
    last = max(length - PASSAGE, 0)
    return [*range(0, last, PASSAGE), last] if length else []


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share) for each benchmark item that a document holds.

    ``share`` is the part of the item's words that recur in order. Null and empty
    texts on either side match nothing, and other columns are ignored. Repeated
    rows of a document or an item give their pair once.
    """
    rows = id_and_text(docs)
    table = latent_directions(rows)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    block: list[tuple[int, list[int]]] = []

    def search(items: list[tuple[int, list[int]]]) -> DataFrame:
        words = np.array([w for _, item in items for w in item], dtype=U64)
        begin = np.cumsum([0] + [len(item) for _, item in items])
        pieces = [(i, begin[i] + s, min(begin[i] + s + PASSAGE, begin[i + 1]))
                  for i, (_, item) in enumerate(items) for s in _starts(len(item))]
        of, low, high = np.array(pieces).T
        targets = _vectors(table, words, low, high)
        distinct = [set(item) for _, item in items]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, max_bytes=1 << 19):
                hashes, first = _features(part)
                text, start, vectors = _windows(table, hashes, first)
                if not len(text):
                    continue
                near = [np.argwhere(vectors[i:i + 4096] @ targets.T >= COSINE) + [i, 0]
                        for i in range(0, len(vectors), 4096)]
                near = np.concatenate(near)
                best: dict[tuple[int, int], float] = {}
                pairs = np.unique(np.stack([text[near[:, 0]], of[near[:, 1]], start[near[:, 0]]], axis=1), axis=0)
                for d, i, s in pairs.tolist():
                    item = items[i][1]
                    if best.get((d, i), 0) >= COPIED:
                        continue
                    around = hashes[max(first[d], s - len(item)):min(first[d + 1], s + PASSAGE + len(item))].tolist()
                    # Words that are missing altogether bound the subsequence from above.
                    if len(item) - len(distinct[i].difference(around)) < PARAPHRASED * len(item):
                        continue
                    share = common_subsequence(item, around) / len(item)
                    end = item[-CLOSING_WORDS:]
                    if share >= COPIED or share >= PARAPHRASED and any(
                            around[j:j + len(end)] == end for j in range(len(around))):
                        best[d, i] = max(share, best.get((d, i), 0))
                ids = part.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d] for d, _ in best], pa.int64()),
                     pa.array([items[i][0] for _, i in best], pa.int64()),
                     pa.array(best.values(), pa.float64())], ["doc_id", "item_id", "share"])

        return rows.mapInArrow(run, "doc_id long, item_id long, share double")

    for row in benchmark.select("item_id", "text").dropna().toLocalIterator():
        raw = np.frombuffer(row["text"].encode(), dtype=np.uint8)
        item = word_hashes(np.array([0, len(raw)]), raw, lower=True)[0].tolist() if len(raw) else []
        if item:
            block.append((row["item_id"], item))
        if len(block) == BLOCK_ITEMS:
            found, block = found.union(search(block)), []
    if block:
        found = found.union(search(block))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold benchmark items."""
    return find_benchmark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
