"""Removal of long word passages that an earlier document holds.

Each shard indexes its passages as an FM-index: the Burrows-Wheeler transform in
a wavelet matrix of packed bits. Windows are matched by backward search, all of a
block at once, and a match's interval gives the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starfit.llm.repeats import merged, repeated_spans
from starfit.llm.texts import documents, quoted, text_key, word_hashes

#: Words in a passage that counts as repeated.
WINDOW = 50
#: Words in the grams whose smallest hash deals the windows.
GRAM = 25


class FMIndex:
    """Backward search over a sequence of symbols; the last one is the only smallest."""

    def __init__(self, text: np.ndarray):
        self.suffixes = _sorted_suffixes(text)
        column = text[self.suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(column))])
        self.levels = []
        for level in reversed(range(int(text.max()).bit_length())):
            bits = (column >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little")
            packed = packed.view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, ones, len(bits) - int(bits.sum())))
            column = np.concatenate([column[~bits], column[bits]])
        symbols = np.arange(len(self.before) - 1)
        self.before = self.before[:-1] - self._walk(symbols, np.zeros(len(symbols), dtype=np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, ones, zeros in self.levels:
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[block] + np.bitwise_count(packed[block] & mask)
            at = np.where(symbol >> level & 1, zeros + rank, at - rank)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more symbol in front of each match."""
        return self.before[symbol] + self._walk(symbol, low), self.before[symbol] + self._walk(symbol, high)


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix starts in ascending order, by ranks over spans that double."""
    rank, span, n = np.unique(text, return_inverse=True)[1].astype(np.int64), 1, len(text)
    while rank.max() < n - 1:
        then = np.zeros(n, dtype=np.int64)
        then[:-span] = rank[span:] + 1
        rank = np.unique(rank * (n + 1) + then, return_inverse=True)[1]
        span *= 2
    return np.argsort(rank)


def earliest_by_backward_search(parts: list[np.ndarray], usable: np.ndarray, order: np.ndarray,
                                window: int = WINDOW) -> np.ndarray:
    """For each usable start, the smallest rank at which the same window starts."""
    values = np.concatenate(parts)
    ends = np.cumsum([len(p) for p in parts])
    symbols = np.unique(values, return_inverse=True)[1].astype(np.int64) + 2
    index = FMIndex(np.append(np.insert(symbols, ends, 1), 0))
    ranks = np.append(np.insert(order, ends, np.iinfo(np.int64).max), np.iinfo(np.int64).max)[index.suffixes]
    out = order[usable]
    open_ = np.arange(len(usable))
    low = np.zeros(len(usable), dtype=np.int64)
    high = np.full(len(usable), len(index.suffixes), dtype=np.int64)
    for step in reversed(range(window)):
        low, high = index.extend(symbols[usable[open_] + step], low, high)
        more = high - low > 1  # a single match is the window itself
        open_, low, high = open_[more], low[more], high[more]
    if len(open_):
        starts, which = np.unique(low, return_inverse=True)
        stops = np.zeros(len(starts), dtype=np.int64)
        stops[which] = high
        best = np.minimum.reduceat(np.append(ranks, 0), np.stack([starts, stops], axis=1).ravel())[::2]
        out[open_] = best[which]
    return out


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop each word that lies in a 50-word passage which a smaller doc_id also holds.

    Returns ``row`` (all columns of ``docs``), ``kept`` (the remaining words,
    joined by one space), ``n_words`` and ``n_removed`` for every row. A null
    text has no words. Rows with the same doc_id and text count as one document,
    different texts under one doc_id as separate ones, and rows without a doc_id
    keep all their words.
    """
    key = text_key(docs)
    texts = docs.select(key.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, word_hashes, WINDOW, GRAM, False, earliest_by_backward_search)
    rows = docs.select(F.struct(*quoted(docs.columns)).alias("row"), key.alias("id"))
    joined = rows.join(spans.withColumnRenamed("doc_id", "id"), "id", "left").select("row", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("row").field("text").to_pylist(),
                                   batch.column("spans").to_pylist(), strict=True):
                # Bytes split at ASCII white space alone.
                found = (text or "").encode().split()
                kept, at = [], 0
                for low, high in merged(spans):
                    kept += found[at:low]
                    at = high
                kept += found[at:]
                out.append((b" ".join(kept).decode(), len(found), len(found) - len(kept)))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, zip(*out, strict=True))],
                                                 ["row", "kept", "n_words", "n_removed"])

    return joined.mapInArrow(run, StructType([
        joined.schema["row"], StructField("kept", StringType()),
        StructField("n_words", LongType()), StructField("n_removed", LongType())]))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of documents before it."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
