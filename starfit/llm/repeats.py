"""Windows that documents repeat, found without comparing every text with every other.

Every window of a text (100 bytes, say) is dealt by the smallest hash among the
short grams inside it, so equal windows always meet under one key. Neighbouring
windows with one key travel as a single piece. Pieces that are equal as a whole
are settled by one grouped minimum; only different pieces under one key go to an
index (a suffix array, an FM-index), which a shard builds over their contents. A
common line in ever new surroundings puts many different pieces under one key;
these are dealt again by longer grams, so no index grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.llm.texts import batch_bytes, gram_hashes, slices, span_hashes
from starfit.session import materialize

#: (text starts, raw bytes) -> (a value for each unit, first unit of each text plus the total).
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Units that an index covers at once; the pieces under one key always stay together.
BLOCK_UNITS = 200_000
#: Units of different pieces that may stay under one key.
KEY_UNITS = 20_000

_SPANS = "array<struct<low:int,high:int>>"


def cut(values: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, start within it, size, key, content hash) of the pieces that cover all windows."""
    grams = gram_hashes(values, gram)
    count = len(values) - window + 1
    if count < 1:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))

    def smallest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(grams[b] < grams[a], b, a)

    # The place of each window's smallest gram, the leftmost of equal ones. A piece
    # ends where it changes, so no window can stand twice in one piece.
    low, span, width = np.arange(len(grams)), 1, window - gram + 1
    while span * 2 <= width:
        low = smallest(low[:-span], low[span:])
        span *= 2
    low = smallest(low[:count], low[width - span:width - span + count])
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + window <= first[owner + 1])
    low, owner = low[at], owner[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    run = np.flatnonzero(new)
    size = np.diff(np.append(run, len(at))) + window - 1
    start = at[run]
    return (owner[run], start - first[owner[run]], size, grams[low[run]].view(np.int64),
            span_hashes(values, start, start + size).view(np.int64))


def repeated_spans(texts: DataFrame, units: Units, window: int, gram: int, within: bool,
                   index: Callable[..., np.ndarray]) -> DataFrame:
    """(doc_id, spans): the unit ranges of each text in ``texts`` covered by windows seen earlier.

    Earlier means in a smaller doc_id or, with ``within``, also further up in the
    same document. ``index(values, usable, order)`` gets the values of many pieces
    laid end to end, the places where a whole window starts, and each place's
    rank in the corpus; it returns the smallest rank at which the same window
    starts. Spans may overlap. ``texts`` has a column text without nulls and as
    doc_id a ``text_key``. Rows without one take no part; rows that share one have
    the same text and count as one document.
    """
    rows = texts.select("doc_id", "text").where("doc_id is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    piece_columns = f"doc_id {id_type}, start int, size int, key long, content long"

    unique = id_type == "bigint"
    pa_id = pa.int64() if unique else pa.decimal128(38, 0)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values, first = units(*batch_bytes(part.column("text")))
            text, start, size, key, content = cut(values, first, window, gram)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), pa.array(start, pa.int32()),
                 pa.array(size, pa.int32()), pa.array(key), pa.array(content)],
                ["doc_id", "start", "size", "key", "content"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, np.ndarray]]:
        """(doc_id, piece, its values) of the pieces listed beside each text."""
        for part in slices(batches):
            values, first = units(*batch_bytes(part.column("text")))
            for i, (doc, listed) in enumerate(zip(part.column("doc_id").to_pylist(),
                                                  part.column("wanted").to_pylist(), strict=True)):
                own = values[first[i]:first[i + 1]]
                for w in listed:
                    yield doc, w, own[w["start"]:w["start"] + w["size"]]

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _chunks(asked(batches)):
            out = [(w["key"], w["content"], doc, w["start"], own.tobytes()) for doc, w, own in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), (None, None, pa_id, None, None),
                                                      strict=True)],
                ["key", "content", "doc_id", "start", "units"])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_keys(batches):
            yield _covered(block, window, within, index)

    def smaller_pieces(longer: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for some in _chunks(asked(batches)):
                first = np.cumsum([0, *(len(own) for _, _, own in some)])
                text, start, size, key, content = cut(np.concatenate([own for _, _, own in some]), first,
                                                      window, longer)
                owner, base = (np.array(c, dtype=np.int64)[text] for c in zip(
                    *((w["content"], w["start"]) for _, w, _ in some), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some[i][0] for i in text], pa_id), pa.array(base + start, pa.int32()), pa.array(size, pa.int32()), pa.array(key),
                     pa.array(content), pa.array(owner), pa.array(base, pa.int32())],
                    ["doc_id", "start", "size", "key", "content", "owner", "base"])
        return run

    def read(firsts: DataFrame) -> DataFrame:
        """The texts that hold the first places of pieces, with the list of these."""
        wanted = (firsts.groupBy(F.col("first.doc_id").alias("doc_id"))
                  .agg(F.collect_list(F.struct(F.col("first.start").alias("start"), "size", "key", "content"))
                       .alias("wanted")))
        # Written first: Spark then knows its size, and sends a short list to the texts, not the texts to it.
        found = rows.join(materialize(wanted, "wanted-pieces"), "doc_id")
        return found if unique else found.dropDuplicates(["doc_id"])

    def settled(cuts: DataFrame, owner: str, base: str, longer: list[int]) -> DataFrame:
        """(owner, spans): the covered ranges of each owner of pieces, counted from ``base``."""
        # Written first, so that Spark can split a frequent key in the join that follows.
        keys = materialize(cuts.groupBy("key").agg(F.count("*").alias("n"), F.min("content").alias("low"),
                                        F.max("content").alias("high"))
                .where("n > 1").selectExpr("key", "low <> high as mixed"), "shared-keys")
        shared = materialize(cuts.join(keys, "key"), "shared-pieces")
        firsts = materialize(shared.groupBy("content").agg(
            F.min(F.struct("doc_id", "start")).alias("first"), F.first("size").alias("size"),
            F.first("key").alias("key"), F.first("mixed").alias("mixed")), "first-pieces")

        # Pieces that differ under one key are read from their first places and indexed.
        # A key with too many of them is dealt again by longer grams; grams as long as
        # the window leave only equal pieces under a key.
        mixed = firsts.where("mixed")
        large = materialize(mixed.groupBy("key").agg(F.sum("size").alias("units"))
                            .where(F.col("units") > KEY_UNITS).select("key"), "large-keys")
        again = bool(longer) and not large.isEmpty()
        dealt = (read(mixed.join(large, "key", "left_anti") if again else mixed)
                 .mapInArrow(contents, f"key long, content long, doc_id {id_type}, start long, units binary")
                 .repartition("key").sortWithinPartitions("key"))
        inner = dealt.mapInArrow(indexed, f"content long, inner {_SPANS}")
        if again:
            parts = read(mixed.join(large, "key", "left_semi")).mapInArrow(
                smaller_pieces(longer[0]), f"{piece_columns}, owner long, base int")
            inner = inner.union(settled(parts, "owner", "base", longer[1:]))
        known = materialize(firsts.select("content", "first").join(inner, "content", "left"), "known-pieces")
        later = (F.col("doc_id") > F.col("first.doc_id"))
        if within:
            later |= (F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") > F.col("first.start"))
        whole = F.array(F.struct(F.lit(0).alias("low"), F.col("size").alias("high")))
        at = F.col("start") - F.expr(base)
        return (shared.join(known, "content")
                .select(F.col(owner), at.alias("at"),
                        F.explode(F.when(later, whole).otherwise(F.col("inner"))).alias("s"))
                .groupBy(owner).agg(F.collect_set(F.struct(
                    (F.col("at") + F.col("s.low")).alias("low"),
                    (F.col("at") + F.col("s.high")).alias("high"))).alias("spans")))

    return settled(rows.mapInArrow(pieces, piece_columns), "doc_id", "0", [(gram + window) // 2, window])


def _chunks(pieces: Iterator[tuple[int, dict, np.ndarray]]) -> Iterator[list[tuple[int, dict, np.ndarray]]]:
    """Lists of pieces with about ``BLOCK_UNITS`` units each."""
    held, units = [], 0
    for piece in pieces:
        held.append(piece)
        units += len(piece[2])
        if units > BLOCK_UNITS:
            yield held
            held, units = [], 0
    if held:
        yield held


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows sorted by key, in blocks that never part the rows of one key."""
    block, units = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if units > BLOCK_UNITS and row[0] != block[-1][0]:
                yield block
                block, units = [], 0
            block.append(row)
            units += len(row[4]) // 8
    if block:
        yield block


def _covered(block: list[tuple], window: int, within: bool, index: Callable[..., np.ndarray]) -> pa.RecordBatch:
    """For each piece, the ranges of it that windows from earlier places cover."""
    parts = [np.frombuffer(row[4], dtype=np.uint64) for row in block]
    sizes = np.array([len(p) for p in parts])
    begin = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(begin[-1]) - begin[owner]
    usable = np.flatnonzero(offset + window <= sizes[owner])
    docs = np.unique(np.array([row[2] for row in block]), return_inverse=True)[1]
    order = docs[owner].astype(np.int64) << 32
    if within:
        order += np.array([row[3] for row in block])[owner] + offset
    earliest = index(parts, usable, order)
    hit = usable[earliest < order[usable]]
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (np.diff(hit) != 1) | (owner[hit[1:]] != owner[hit[:-1]])
    low = hit[new]
    high = hit[np.append(new[1:], True)] + window if len(hit) else hit
    spans = [[] for _ in block]
    for piece, a, b in zip(owner[low].tolist(), offset[low].tolist(), (high - low).tolist(), strict=True):
        spans[piece].append({"low": a, "high": a + b})
    return pa.RecordBatch.from_arrays(
        [pa.array([row[1] for row in block], pa.int64()),
         pa.array(spans, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))],
        ["content", "inner"])


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans or []):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out
