"""Removal of long byte strings that stood in the corpus before.

Candidates under one key are compared through a suffix array built by grouping:
suffixes are grouped by their Lyndon prefix, from the highest group to the
lowest, and the order within each group then follows from suffixes already placed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from starfit.llm.repeats import merged, repeated_spans
from starfit.llm.texts import byte_values, documents, gram_hashes, quoted, text_key

#: Bytes in a string that counts as repeated.
WINDOW = 100
#: Bytes in the grams whose smallest hash deals the windows.
GRAM = 50


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order; the last symbol is the only smallest one."""
    n = len(text)
    members: list[list[int]] = []
    group = [0] * n
    number = {}
    for symbol in sorted(set(text)):
        number[symbol] = len(members)
        members.append([])
    for i, symbol in enumerate(text):
        group[i] = number[symbol]
        members[group[i]].append(i)
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    smaller = [-1] * n  # the nearest suffix before i in a lower group
    done = [False] * n
    current = len(members) - 1
    while current >= 0:
        counts: dict[int, int] = {}
        for i in members[current]:
            if group[i] != current:
                continue
            done[i] = True
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                counts[j] = counts.get(j, 0) + 1
        # A suffix followed by more copies of this group's prefix sorts higher.
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in counts.items():
            moved.setdefault((-count, group[j]), []).append(j)
        for (_, old), found in sorted(moved.items()):
            new = len(members)
            found.sort()
            members.append(found)
            for j in found:
                group[j] = new
            after = above[old]
            above[old] = new
            above.append(after)
            below.append(old)
            if after >= 0:
                below[after] = new
        current = below[current]
    # Room for every group, from the lowest to the highest.
    free, total, current = [0] * len(members), 0, 0
    size = np.bincount(group, minlength=len(members)).tolist()
    while current >= 0:
        free[current] = total
        total += size[current]
        current = above[current]
    order = [-1] * n
    placed = [False] * n
    order[0], placed[n - 1] = n - 1, True
    free[group[n - 1]] += 1
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            order[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return order


def earliest_by_suffix_array(parts: list[np.ndarray], usable: np.ndarray, order: np.ndarray,
                             window: int = WINDOW) -> np.ndarray:
    """For each usable start, the smallest rank at which the same window starts."""
    values = np.concatenate(parts)
    symbols = np.unique(values, return_inverse=True)[1] + 2
    ends = np.cumsum([len(p) for p in parts])
    text = np.insert(symbols, ends, 1)  # 1 parts the pieces, 0 ends the text
    found = np.array(suffix_array([*text.tolist(), 0]))
    place = np.insert(np.arange(len(values)), ends, -1)
    found = place[found[found < len(place)]]
    wanted = np.zeros(len(values), dtype=bool)
    wanted[usable] = True
    found = found[found >= 0]
    found = found[wanted[found]]
    grams = gram_hashes(values, window)[found]
    runs = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(found) else found
    out = order.copy()
    if len(found):
        out[found] = np.repeat(np.minimum.reduceat(order[found], runs), np.diff(np.append(runs, len(found))))
    return out[usable]


def remove_repeated_bytes(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Drop each byte that lies in a 100-byte string which also starts earlier in the corpus.

    Returns ``row`` (all columns of ``docs``), ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` for every row. A null text counts
    as empty. Rows with the same doc_id and text count as one document, different
    texts under one doc_id as separate ones, and rows without a doc_id keep their
    whole text. With ``whole_characters``, ``kept`` is a string, and the bytes left
    of a character that a cut has parted are missing from it.
    """
    key = text_key(docs)
    texts = docs.select(key.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, lambda starts, raw: (byte_values(raw), starts), WINDOW, GRAM,
                           True, earliest_by_suffix_array)
    rows = docs.select(F.struct(*quoted(docs.columns)).alias("row"), key.alias("id"))
    joined = rows.join(spans.withColumnRenamed("doc_id", "id"), "id", "left").select("row", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("row").field("text").to_pylist(),
                                   batch.column("spans").to_pylist(), strict=True):
                raw, kept, at, gone = (text or "").encode(), [], 0, merged(spans)
                for low, high in gone:
                    kept.append(raw[at:low])
                    at = high
                kept.append(raw[at:])
                rest = b"".join(kept)
                text = "".join(k.decode(errors="ignore") for k in kept) if whole_characters else rest
                out.append((text, len(raw), len(raw) - len(rest), len(gone)))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, zip(*out, strict=True))],
                                                 ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(run, StructType([
        joined.schema["row"], StructField("kept", StringType() if whole_characters else BinaryType()),
        *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that stood earlier in the corpus."""
    return remove_repeated_bytes(documents(spark, data_dir)).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
