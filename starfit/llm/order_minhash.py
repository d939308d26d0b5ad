"""Order MinHash fingerprints: how alike two texts are, in content and in order.

Every byte k-mer of a text is numbered by occurrence, so that the third "the "
differs from the first. Hashes deal the numbered k-mers into bins; each bin
keeps its few smallest, puts them back in text order and hashes that tuple. Two
texts agree in a bin when they share these k-mers *and* their order, so the
share of equal bins falls with every edit, moved passages included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import U64, documents, id_and_text, mix, slices

#: Bytes in a k-mer; eight fill one machine word, so k-mers compare exactly.
KMER = 8
#: Bins, that is independent samples of a text.
BINS = 64
#: K-mers a bin keeps. Two make the signature sensitive to order.
TUPLE = 2
#: Most id ranges the documents are dealt into; each task takes several.
MAX_RANGES = 4000

_LAST = U64(2**64 - 1)


def signature(text: bytes) -> np.ndarray:
    """``BINS`` 16-bit values; 0 marks a bin that no k-mer fell into.

    A text shorter than a k-mer counts as one k-mer, padded with zero bytes; an
    empty text has no k-mer at all.
    """
    if not text:
        return np.zeros(BINS, dtype=np.uint16)
    raw = text if len(text) >= KMER else text.ljust(KMER, b"\0")
    n = len(raw) - KMER + 1
    grams = np.empty(n, dtype=U64)
    for i in range(min(KMER, n)):
        grams[i::KMER] = np.frombuffer(raw, dtype="<u8", offset=i, count=(len(raw) - i) // KMER)
    grams = mix(grams)
    # Number repeated k-mers: sorted by (k-mer, position), a run holds one k-mer.
    bits = n.bit_length()
    keys = np.sort((grams >> U64(bits) << U64(bits)) | np.arange(n, dtype=U64))
    order = (keys & U64((1 << bits) - 1)).astype(np.int64)
    keys >>= U64(bits)
    again = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    if len(again):
        # again - (its index) is constant within a run of repeats that follow each other.
        run = np.flatnonzero(np.diff(again, prepend=-1) != 1)
        base = np.repeat(again[run], np.diff(np.append(run, len(again)))) - 1
        grams[order[again]] = mix(grams[order[again]]
                                  + (again - base).astype(U64) * U64(0x9E3779B97F4A7C15))
    # The highest bits name the bin, the others rank within it. All bins are
    # settled once each has its few smallest, mostly from a small share of all.
    share = BINS * 7 * TUPLE / n
    while True:
        if share < 0.5:
            order = np.flatnonzero(grams << U64(6) < U64(int(share * 2**64)))
        else:
            order = np.arange(n)
        small = np.argsort(grams[order])
        order = order[small]
        ranked = grams[order]
        bins = (ranked >> U64(58)).astype(np.int64)
        if len(order) == n or np.bincount(bins, minlength=BINS).min() >= TUPLE:
            break
        share *= 4
    n = len(order)
    first = np.searchsorted(bins, np.arange(BINS))
    size = np.diff(np.append(first, n))
    picked = first[:, None] + np.arange(TUPLE)
    empty = np.arange(TUPLE) >= size[:, None]
    picked = np.minimum(picked, n - 1)
    place = np.where(empty, len(raw), order[picked])
    value = np.where(empty, _LAST, ranked[picked])
    value = np.take_along_axis(value, np.argsort(place, axis=1, kind="stable"), axis=1)
    out = value[:, 0]
    for i in range(1, TUPLE):
        out = mix(out * U64(3) + value[:, i])
    short = (out >> U64(48)).astype(np.uint16)
    return np.where(size == 0, 0, np.maximum(short, 1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal bins among those that either text fills; 1 for two empty texts."""
    used = (a != 0) | (b != 0)
    return float((a == b)[used].mean()) if used.any() else 1.0


def _with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt into id ranges, each also holding the first document behind it.

    Adds ``part`` and ``place``; within a part, ``place`` gives the order, and the
    row behind a document is its successor (the very first one after the last).
    Only the ids at the range bounds pass through the driver. Rows without an id
    lie in parts of their own, below zero.
    """
    ids = docs.select("doc_id").where("doc_id is not null")
    bounds = sorted({int(b) for b in ids.approxQuantile(
        "doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    firsts = sorted(r["first"] for r in ids.groupBy(_range_of(bounds).alias("part")).agg(
        F.min("doc_id").alias("first")).collect())
    # The first document of each range is copied into the range before it.
    into = {first: (i - 1) % len(firsts) for i, first in enumerate(firsts)}
    apart = F.expr(f"cast(-1 - pmod(xxhash64(text), {parts}) as int)")
    own = docs.withColumn("part", F.when(F.col("doc_id").isNull(), apart).otherwise(_range_of(firsts))).withColumn(
        "follows", F.lit(False))
    if not firsts:
        return own
    copies = (docs.where(F.col("doc_id").isin(list(into)))
              .withColumn("part", F.element_at(
                  F.create_map(*[F.lit(x) for kv in into.items() for x in kv]), F.col("doc_id")))
              .withColumn("follows", F.lit(True)))
    return own.unionByName(copies)


def _range_of(firsts: list[int]) -> F.Column:
    """The position of the last range that begins at or before ``doc_id``; -1 before the first."""
    starts = F.array(*[F.lit(x) for x in firsts]).cast("array<bigint>")
    return F.size(F.filter(starts, lambda s: s <= F.col("doc_id"))) - 1


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of the next document."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited version of it, and compare.

    ``docs`` needs doc_id and text; other columns are ignored. Null texts count
    as empty. The edit swaps the last half of a text for the beginning of the
    next document by id. ``near_edited`` and ``near_next`` are the likeness of a
    document's fingerprint to that of the edited text and of the next document.
    Every row gives one result: rows that share an id follow each other by text,
    and a lone document or a row without an id is followed by itself.
    """
    rows = id_and_text(docs)
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (_with_next(rows, min(4 * count, MAX_RANGES)).repartition(count, "part")
             .sortWithinPartitions("part", "follows", "doc_id", "text"))

    def compared(doc: int | None, text: str, own: np.ndarray, following: str, sketch: np.ndarray) -> tuple:
        changed = edited_text(text, following).encode()
        edited = signature(changed)
        return (doc, len(text), hashlib.sha256(changed).hexdigest(), own.astype(">u2").tobytes().hex(),
                edited.astype(">u2").tobytes().hex(), likeness(own, edited), likeness(own, sketch))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document whose successor comes next
        for piece in slices(batches):
            out = []
            for part, follows, doc, text in zip(*(piece.column(c).to_pylist() for c in (
                    "part", "follows", "doc_id", "text")), strict=True):
                if follows and held is None:
                    continue  # shares its id with the successor already used
                sketch = signature(text.encode())
                if doc is None:
                    out.append(compared(doc, text, sketch, text, sketch))
                    continue
                if held is not None and held[0] == part:
                    out.append(compared(*held[1:], text, sketch))
                held = None if follows else (part, doc, text, sketch)
            if out:
                ids, *others = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *map(pa.array, others)],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next"])

    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and measure how far an edit of half its text moves it."""
    return fingerprint_edits(documents(spark, data_dir))
