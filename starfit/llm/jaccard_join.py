"""Near-duplicate documents: an exact Jaccard join over word shingles.

Equal shingle sets count as one. Hashes deal a set's shingles into so many parts
that two sets alike enough must agree on a whole part, so only sets that share a
part ever meet. Under a shared part, each set is a point (its shingle counts in a
few hash groups) in an R-tree; the summed minima of two points or nodes bound the
overlap from above, and the pairs that survive are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import U64, batch_bytes, documents, gram_hashes, id_and_text, mix, shares_ids, slices
from starfit.llm.texts import span_hashes, word_hashes
from starfit.session import discard, materialize

#: Words in a shingle, and the least similarity of linked documents, in percent.
SHINGLE, PERCENT = 4, 85
#: Coordinates of a point, and points in a leaf of the tree. With many coordinates, few sets
#: that differ too much look alike, so few texts are compared in vain.
GROUPS, LEAF = 256, 16


def shingle_set(words: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a text's word hashes; fewer words form one shingle together."""
    if 0 < len(words) < shingle:
        return span_hashes(words, np.array([0]), np.array([len(words)]))
    return np.unique(gram_hashes(words, shingle))


def size_class(n: int, percent: int = PERCENT) -> tuple[int, int]:
    """(number, largest size) of the class of sets of size ``n``; linked sets lie at most one class apart."""
    number, top = 0, 6
    while n > top:
        number, top = number + 1, (top + 1) * 100 // percent
    return number, top


def part_keys(found: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set, at least one of which it shares with every other set that is alike enough.

    A set so small that one more or one less shingle makes it too different has
    none: only an equal set could link with it, and equal sets count as one.
    """
    if len(found) * (100 - percent) < percent:
        return np.zeros(0, dtype=np.int64)
    number, top = size_class(len(found), percent)
    keys = []
    for level, largest in ((number, top), (number + 1, (top + 1) * 100 // percent)):
        # Two sets of this size or less that are just alike enough differ in so many shingles.
        differ = (100 - percent) * 2 * largest // (100 + percent)
        spare = 2 + differ // 32
        parts = differ + 1 + spare
        part = (mix(found + U64(level)) % U64(parts)).astype(np.int64)
        sums = np.zeros(parts, dtype=U64)
        np.add.at(sums, part, mix(found))
        filled = np.bincount(part, minlength=parts) > 0
        # With more empty parts than spare ones, agreement may lie in empty parts alone.
        use = filled if (~filled).sum() <= spare else np.ones(parts, dtype=bool)
        keys.append(mix(sums + U64(level << 32) + np.arange(parts, dtype=U64) * U64(0x9E3779B97F4A7C15))[use])
    return np.concatenate(keys).view(np.int64)


def pack_point(found: np.ndarray) -> bytes:
    """The number of a set's shingles in each hash group, one byte each where that is enough."""
    counts = np.bincount((found >> U64(56)).astype(np.int64), minlength=GROUPS)
    return counts.astype(np.uint8 if counts.max() < 256 else np.int32).tobytes()


def unpack_point(packed: bytes) -> np.ndarray:
    """The counts behind :func:`pack_point`."""
    return np.frombuffer(packed, dtype=np.uint8 if len(packed) == GROUPS else np.int32)


def close_pairs(points: np.ndarray, sizes: np.ndarray, label: np.ndarray,
                percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Pairs with different labels whose points allow enough overlap, by a join of the tree with itself."""
    order = np.lexsort((*points.T[:2], sizes))
    points, sizes, label = points[order], sizes[order], label[order]
    nodes: dict[tuple[int, int], tuple] = {}

    def node(low: int, high: int) -> tuple:
        if (low, high) not in nodes:
            own = label[low:high]
            nodes[low, high] = (points[low:high].max(0), int(sizes[low:high].min()),
                                int(own[0]) if (own == own[0]).all() else None)
        return nodes[low, high]

    stack = [((0, len(points)), (0, len(points)))]
    while stack:
        a, b = stack.pop()
        (most_a, least_a, one_a), (most_b, least_b, one_b) = node(*a), node(*b)
        if one_a is not None and one_a == one_b:
            continue
        if (100 + percent) * int(np.minimum(most_a, most_b).sum()) < percent * (least_a + least_b):
            continue
        if a[1] - a[0] <= LEAF and b[1] - b[0] <= LEAF:
            shared = np.minimum(points[a[0]:a[1], None], points[None, b[0]:b[1]]).sum(2)
            fits = ((100 + percent) * shared >= percent * (sizes[a[0]:a[1], None] + sizes[None, b[0]:b[1]]))
            fits &= label[a[0]:a[1], None] != label[None, b[0]:b[1]]
            for i, j in np.argwhere(fits).tolist():
                if a[0] + i < b[0] + j:
                    yield int(order[a[0] + i]), int(order[b[0] + j])
            continue
        halves = [[(r[0], (r[0] + r[1]) // 2), ((r[0] + r[1]) // 2, r[1])] if r[1] - r[0] > LEAF else [r]
                  for r in (a, b)]
        stack += [(x, y) for x in halves[0] for y in halves[1] if x[0] <= y[0]]


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id that each node reaches over ``edges`` (a, b)."""
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = materialize(nodes.select("id", F.col("id").alias("label")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        stepped = labels.join(near, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # Follow the label's own label, which halves long chains.
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        moved = materialize(stepped.join(jump, "label", "left").select(
            "id", "old", F.least("label", "further").alias("label")), "labels")
        discard(labels)
        labels = moved
        if moved.where("old <> label").isEmpty():
            discard(both)
            return labels.select("id", "label")


def _sets(docs: DataFrame, shingle: int, percent: int, full: bool) -> DataFrame:
    """Each document's set: its id and size, and with ``full`` also text, point and keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, first = word_hashes(*batch_bytes(part.column("text")), lower=True)
            sets = [shingle_set(hashes[a:b], shingle) for a, b in zip(first, first[1:], strict=False)]
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                       pa.array([int(mix(mix(s).sum(keepdims=True) + U64(len(s))).view(np.int64)[0])
                                 for s in sets], pa.int64())]
            if full:
                columns += [part.column("text"),
                            pa.array([pack_point(s) for s in sets], pa.binary()),
                            pa.array([part_keys(s, percent) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "n_shingles", "id", "text", "point", "keys"][:len(columns)])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_shingles long, id long" + (
        ", text string, point binary, keys array<long>" if full else ""))


def _verified(pairs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets, made again from the texts, are alike enough."""
    def full(column: pa.Array) -> list[np.ndarray]:
        hashes, first = word_hashes(*batch_bytes(column), lower=True)
        return [shingle_set(hashes[a:b], shingle) for a, b in zip(first, first[1:], strict=False)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "x"):
            # Pairs of one representative mostly follow each other; its set is made once.
            a = batch.column("a").to_numpy()
            new = np.append(True, a[1:] != a[:-1])
            left, keep = full(batch.column("x").filter(pa.array(new))), []
            for i, y in zip(np.cumsum(new) - 1, full(batch.column("y")), strict=True):
                shared = len(np.intersect1d(left[i], y, assume_unique=True))
                keep.append((100 + percent) * shared >= percent * (len(left[i]) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # The representative's text comes last, so it is not sent along once for every link.
    left = sets.select(F.col("id").alias("a"), F.col("text").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("text").alias("y"))
    return materialize(pairs.distinct().join(right, "b").join(left, "a").select("a", "b", "x", "y")
                       .mapInArrow(run, "a long, b long"), "verified-links")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (columns doc_id and text).

    Two documents link when their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest doc_id within reach. A
    null or empty text, or one without words, links with nothing. Repeated rows
    are kept, and other columns are ignored.
    """
    every = materialize(_sets(docs, shingle, percent, False), "set-ids")
    classes = every.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    full = _sets(docs.select("doc_id", "text").join(classes.select("doc_id"), "doc_id", "left_semi"),
                 shingle, percent, True)
    # Only rows that share a doc_id can bring a set twice.
    sets = materialize(full.dropDuplicates(["id"]) if shares_ids(every) else full, "shingle-sets")
    rows = sets.select("id", F.explode("keys").alias("key"))
    # Near copies share many parts; one key stands for all with the same sets.
    keys = materialize(rows.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("id").alias("ids"),
                                    F.min("id").alias("pivot"))
            .where("n > 1").groupBy("n", "ids", "pivot").agg(F.min("key").alias("key")), "part-groups")
    shared = materialize(rows.join(keys.select("key", "pivot"), "key"), "shared-parts")
    # First each set against one set of its part, which joins large groups without all their pairs.
    links = _verified(shared.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")),
                      sets, shingle, percent)
    nodes = shared.select("id").distinct()
    labels = components(nodes, links)
    labelled = shared.join(labels, "id")
    split = labelled.groupBy("key").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l <> h")
    open_ = (labelled.join(split.select("key"), "key", "left_semi")
             .join(sets.select("id", "n_shingles", "point"), "id")
             .select("key", "id", "label", "n_shingles", "point").repartition("key").sortWithinPartitions("key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: list[tuple]) -> pa.RecordBatch:
            points = np.stack([unpack_point(r[4]) for r in rows])
            found = [(rows[i][1], rows[j][1]) for i, j in close_pairs(
                points, np.array([r[3] for r in rows]), np.array([r[2] for r in rows]), percent)]
            return pa.RecordBatch.from_arrays(
                [pa.array([min(p) for p in found], pa.int64()), pa.array([max(p) for p in found], pa.int64())],
                ["a", "b"])

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[0] != held[0][0]:
                    yield pairs(held)
                    held = []
                held.append(row)
        if held:
            yield pairs(held)

    more = _verified(open_.mapInArrow(search, "a long, b long"), sets, shingle, percent)
    labels = components(nodes, links.union(more))
    discard(sets, keys, shared, links, more)
    grouped = classes.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"), "doc_id")
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (every.join(grouped.select("id", "label").join(smallest, "label"), "id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share most of their word shingles."""
    return near_duplicates(documents(spark, data_dir))
