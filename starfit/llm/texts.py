"""Text columns as numpy arrays: bytes, words and their hashes.

Spark hands Arrow batches to the tasks; the helpers here read the UTF-8 bytes
of a whole batch as one array, so that hashing and windowing run over millions
of bytes per numpy call and never loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

U64 = np.uint64
#: Odd multiplier of the positional hashes (all arithmetic is modulo 2**64).
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
#: One random 64-bit value per byte.
_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=U64)
#: The six ASCII white-space characters that separate words: space, \t \n \v \f \r.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Lower case for A-Z only; every other byte stays.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_powers = {"up": np.ones(1, dtype=U64), "down": np.ones(1, dtype=U64)}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a null text reads as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def quoted(columns: list[str]) -> list[F.Column]:
    """Columns by their exact names, which may hold dots or backticks."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in columns]


def shares_ids(docs: DataFrame) -> bool:
    """Whether any doc_id stands in several rows; reads and shuffles the ids alone."""
    return not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def text_key(docs: DataFrame) -> F.Column:
    """What tells the texts of ``docs`` apart, in the order of doc_id; null without one.

    This is the doc_id itself or, where rows share ids, a number made of the
    doc_id and a hash of the text, so only rows equal in both count as one.
    """
    doc = F.col("doc_id").cast("long")
    if not shares_ids(docs):
        return doc
    hashed = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 4)
    return (doc.cast("decimal(19,0)") * F.lit(2**60).cast("decimal(19,0)")
            + hashed.cast("decimal(19,0)")).cast("decimal(38,0)")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        offsets, _ = text_buffers(batch.column(column))
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column without nulls; nothing is copied."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    found = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return found.astype(np.int64), raw


def batch_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(starts, bytes): the texts of a column end to end, and where each begins (one more: the end)."""
    offsets, raw = text_buffers(column)
    return offsets - offsets[0], raw[offsets[0]:offsets[-1]]


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, or of its inverse."""
    key, base = ("down", _INVERSE) if inverse else ("up", _BASE)
    have = _powers[key]
    while len(have) < n:
        have = np.concatenate([have, have * U64(pow(base, len(have), 2**64))])
    _powers[key] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    out = values ^ (values >> U64(30))
    out *= U64(0xBF58476D1CE4E5B9)
    out ^= out >> U64(27)
    out *= U64(0x94D049BB133111EB)
    out ^= out >> U64(31)
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, equal for equal spans wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    aligned = (sums[ends] - sums[starts]) * powers(len(values) + 1, inverse=True)[starts]
    return mix(aligned + (ends - starts).astype(U64) * U64(0xD6E8FEB86659FD93))


def gram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive values (empty if there are fewer)."""
    n = len(values)
    if n < k:
        return np.zeros(0, dtype=U64)
    starts = np.arange(n - k + 1)
    return span_hashes(values, starts, starts + k)


def words(starts: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """White-space separated words of texts laid end to end.

    Returns (word starts, word ends, first word of each text plus the total).
    """
    space = _IS_SPACE[raw]
    inside = ~space
    begins = inside.copy()
    begins[1:] &= space[:-1]
    edges = starts[1:-1]
    edges = edges[edges < len(raw)]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= space[1:]
    last = edges[edges > 0] - 1
    stops[last] = inside[last]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return begins, stops, np.searchsorted(begins, starts)


def word_hashes(starts: np.ndarray, raw: np.ndarray,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, first word of each text plus the total)."""
    begins, stops, first = words(starts, raw)
    table = _BYTE_VALUES[LOWER_ASCII] if lower else _BYTE_VALUES
    return span_hashes(table[raw], begins, stops), first


def byte_values(raw: np.ndarray) -> np.ndarray:
    """The random 64-bit value of each byte."""
    return _BYTE_VALUES[raw]
