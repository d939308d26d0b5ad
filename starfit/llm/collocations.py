"""Mine phrases whose words stand together more often than chance would have it.

Counts of all phrases come from suffix trees over words, cut at the longest
phrase wanted. One tree would outgrow any machine, so the suffixes are divided
by their first words (vertical partitioning):

1. Words are counted, then pairs of neighbours of which both words are frequent.
2. Frequent pairs are the first prefixes. One that begins more suffixes than a
   quarter of a task's budget is extended by a word, and its extensions are
   counted, until all prefixes fit or have full length.
3. Prefixes are dealt to groups of about one budget each. Every group builds its
   own tree from its suffixes and reads each phrase's count from the totals of
   its leaves, independently of the others.

Frequent prefixes reach the tasks as a bit filter of fixed size. It may let a
rare prefix pass, which costs a few more rows, and never stops a frequent one;
counts come from the trees alone. So only suffixes that begin with a frequent
pair are shuffled, and a suffix ends where a rare pair begins.

A null or empty text has no words, a null language is ``und``, repeated rows
count each time, and an empty table gives no phrases.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfit.llm.texts import LOWER_ASCII, batch_bytes, byte_values, documents, mix, slices, span_hashes
from starfit.session import materialize

U64 = np.uint64
#: ASCII punctuation and line ends that no phrase crosses.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Bits of the filter of frequent prefixes: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
#: Suffixes that one tree may hold.
BUDGET = 1_000_000
#: Bytes of text whose words a task takes apart at a time, and phrases it copies at a time.
TEXT_STEP = 1 << 19
PHRASE_STEP = 20_000
#: 1: between words, 2: between pieces, 0: part of a word.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(BREAKS)] = 2


class Words:
    """The words of a batch of texts, laid out again with one space after each."""

    def __init__(self, batch: pa.RecordBatch):
        starts, raw = batch_bytes(batch.column("text"))
        kinds = KINDS[raw]
        inside = kinds == 0
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[starts] = True
        begins = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
        stops = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        sizes = stops - begins
        self.ends = np.cumsum(sizes + 1) - 1
        self.begins = self.ends - sizes
        self.raw = np.full(int(sizes.sum()) + len(sizes), 0x20, dtype=np.uint8)
        self.raw[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = LOWER_ASCII[raw[inside]]
        self.hashes = span_hashes(byte_values(self.raw), self.begins, self.ends)

        row = np.searchsorted(starts, begins, side="right") - 1
        breaks = np.concatenate([[0], np.cumsum(kinds == 2)])
        #: Whether each word and the next one may stand in one phrase.
        self.joined = (row[1:] == row[:-1]) & (breaks[begins[1:]] == breaks[stops[:-1]])
        languages = batch.column("lang").dictionary_encode()
        self.languages = languages.dictionary
        self.lang = languages.indices.to_numpy(zero_copy_only=False)[row]
        salts = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in self.languages.to_pylist()]
        self.salt = np.frombuffer(b"".join(salts), dtype=U64)[self.lang]

    def __len__(self) -> int:
        return len(self.begins)

    def starts_of(self, size: int) -> np.ndarray:
        """The words from which a phrase of ``size`` words runs without a break."""
        breaks = np.concatenate([[0], np.cumsum(~self.joined)])
        first = np.arange(max(len(self) - size + 1, 0))
        return first[breaks[first + size - 1] == breaks[first]]

    def keys(self, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """A hash of language and text for phrases of ``size`` words from each of ``first``."""
        return mix(span_hashes(self.hashes, first, first + size) ^ self.salt[first])

    def phrases(self, first: np.ndarray, size: int | np.ndarray) -> dict[str, pa.Array]:
        """Language and text of phrases."""
        begin, length = self.begins[first], self.ends[first + size - 1] - self.begins[first]
        offsets = np.concatenate([[0], np.cumsum(length)])
        data = np.empty(offsets[-1], dtype=np.uint8)
        # Each byte needs a place of eight bytes while it is copied, so only some phrases are copied at a time.
        for start in range(0, len(first), PHRASE_STEP):
            stop = min(start + PHRASE_STEP, len(first))
            low, high = offsets[start], offsets[stop]
            data[low:high] = self.raw[np.arange(low, high) + np.repeat((begin - offsets[:-1])[start:stop], length[start:stop])]
        text = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return {"lang": self.languages.take(pa.array(self.lang[first])), "phrase": text}


def scan(docs: DataFrame, read: Callable[[Words], dict], schema: str, held_rows: int = 1_000_000) -> DataFrame:
    """Apply ``read`` to the words of all texts; equal rows of a task become one with their number ``n``."""
    def counted(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(tables)
        tables.clear()  # what was counted is not kept while the result is sent
        columns = [name for name in table.column_names if name != "n"]
        table = table.group_by(columns).aggregate([("n", "sum")]).rename_columns([*columns, "n"])
        for part in table.to_batches(100_000):
            kinds = [pa.string() if pa.types.is_large_string(f.type) else f.type for f in part.schema]
            yield part.cast(pa.schema(list(zip(part.schema.names, kinds))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in slices(batches, max_bytes=TEXT_STEP):
            words = Words(batch)
            if len(words):
                found = pa.table(read(words))
                held.append(found.append_column("n", pa.array(np.ones(len(found), np.int64))))
                rows += len(found)
            if rows >= held_rows:
                yield from counted(held)
                rows = 0
        if held:
            yield from counted(held)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A filter that holds every ``key``: FILTER_BITS / 64 numbers at most, put together by Spark."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = (keys.select(F.shiftright(place, 6).alias("number"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("number").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, dtype=U64)
    bits[found.column("number").to_numpy()] = found.column("bits").to_numpy().view(U64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter holds each key; it may hold a few others too."""
    place = keys & U64(FILTER_BITS - 1)
    return (bits[(place >> U64(6)).astype(np.int64)] >> (place & U64(63)) & U64(1)).astype(bool)


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word by language, with the word's key."""
    def read(words: Words) -> dict:
        each = np.arange(len(words))
        return words.phrases(each, 1) | {"key": words.keys(each, 1).view(np.int64)}

    return (scan(docs, read, "lang string, phrase string, key long, n long")
            .groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")))


def prefix_counts(docs: DataFrame, size: int, shorter: np.ndarray) -> DataFrame:
    """Occurrences of each phrase of ``size`` words whose first words pass the filter ``shorter``.

    A pair counts only if both of its words pass.
    """
    def read(words: Words) -> dict:
        first = words.starts_of(size)
        first = first[passes(shorter, words.keys(first, size - 1))]
        if size == 2:
            first = first[passes(shorter, words.keys(first + 1, 1))]
        return {"key": words.keys(first, size).view(np.int64)}

    return scan(docs, read, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def suffixes(docs: DataFrame, pairs: np.ndarray, heavy: dict[int, np.ndarray], longest: int,
             groups: int) -> DataFrame:
    """Every suffix that begins with a frequent pair, cut at ``longest`` words or before a rare pair.

    ``part`` is the group of its prefix: two words, or one more than the longest ``heavy``
    prefix it begins with. The nodes of the first ``shared`` words have leaves in other groups too.
    """
    def read(words: Words) -> dict:
        good = np.zeros(len(words), dtype=bool)
        first = np.flatnonzero(words.joined)
        good[first[passes(pairs, words.keys(first, 2))]] = True
        first, rare = np.flatnonzero(good), np.flatnonzero(~good)
        size = np.minimum(rare[np.searchsorted(rare, first)] - first + 1, longest)
        prefix, shared = words.keys(first, 2), np.ones(len(first), dtype=np.int32)
        for length in sorted(heavy):
            more = np.flatnonzero((size >= length) & np.isin(prefix, heavy[length]))
            prefix[more] = words.keys(first[more], np.minimum(size[more], length + 1))
            shared[more] = length
        return words.phrases(first, size) | {"part": (prefix % U64(groups)).astype(np.int64), "shared": shared}

    # Suffixes are long and seldom equal: holding more of them takes memory and saves few rows.
    return scan(docs, read, "lang string, phrase string, part long, shared int, n long", held_rows=250_000)


def leaf_totals(suffix: pa.Table, longest: int, min_count: int) -> pa.Table:
    """Build the tree of one group's suffixes and read the counts of its phrases of two words or more.

    Once suffixes are sorted by their words, those below one node lie side by side: a node of
    depth d ends where the first d words change, and its count is the total of its leaves.
    """
    lists = pc.split_pattern(suffix.column("phrase").combine_chunks(), " ")
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    words = pc.list_flatten(lists)
    number = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    lang = suffix.column("lang").combine_chunks()
    levels = [lang.dictionary_encode().indices.to_numpy(zero_copy_only=False)]
    for depth in range(longest):
        level = np.full(len(sizes), -1, dtype=np.int64)
        level[sizes > depth] = number[(offsets + depth)[sizes > depth]]
        levels.append(level)
    order = np.lexsort(levels[::-1])
    leaves, shared = suffix.column("n").to_numpy()[order], suffix.column("shared").to_numpy()[order]
    changes = np.zeros(len(order), dtype=bool)
    changes[0] = True
    rows, depths, totals = [], [], []
    for depth, level in enumerate(levels):
        level = level[order]
        changes[1:] |= level[1:] != level[:-1]
        if depth < 2:
            continue
        nodes = np.flatnonzero(changes)
        count = np.add.reduceat(leaves, nodes)
        kept = (level[nodes] >= 0) & ((count >= min_count) | (shared[nodes] >= depth))
        rows.append(order[nodes[kept]])
        depths.append(np.full(int(kept.sum()), depth))
        totals.append(count[kept])
    rows, depths = np.concatenate(rows), np.concatenate(depths)
    phrases = [" ".join(words.slice(offsets[row], depth).to_pylist()) for row, depth in zip(rows, depths)]
    return pa.table([lang.take(pa.array(rows)), pa.array(phrases, pa.string()), pa.array(np.concatenate(totals))],
                    ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, longest: int = 5, min_count: int = 100,
                  budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """(all words by language, phrases of 1 to ``longest`` words that occur ``min_count`` times), with counts ``n``."""
    frequent = F.col("n") >= min_count
    words = materialize(word_counts(docs), "words")
    pairs = materialize(prefix_counts(docs, 2, bit_filter(words.where(frequent))).where(frequent), "pairs")
    groups = math.ceil((pairs.agg(F.sum("n")).first()[0] or 1) / budget)
    heavy, level = {}, pairs
    for size in range(2, longest):
        # Four for each budget of suffixes at most.
        above = level.where(F.col("n") > budget // 4).select("key")
        keys = above.toArrow().column("key").to_numpy()
        if not len(keys):
            break
        heavy[size] = keys.view(U64)
        if size + 1 < longest:
            level = materialize(prefix_counts(docs, size + 1, bit_filter(above)), "prefixes")
    trees = (suffixes(docs, bit_filter(pairs), heavy, longest, groups).groupBy("part")
             .applyInArrow(lambda suffix: leaf_totals(suffix, longest, min_count), "lang string, phrase string, n long"))
    # Nodes above an extended prefix have a part of their leaves in each of several groups.
    phrases = trees.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(frequent)
    return words, materialize(words.where(frequent).select("lang", "phrase", "n").unionByName(phrases), "phrases")


def mine_collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000,
                      budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of each language by how far they exceed chance.

    Cut in two, a phrase of count a whose parts have counts l and r among n words scores
    floor(1000 a n / (l r)); its lowest cut counts. Phrases that only occur within one longer
    phrase are left out. Returns lang, rank, phrase, a, l, r, n and score.
    """
    words, counts = phrase_counts(docs, longest, min_count, budget)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    parts = F.split("phrase", " ")
    several = counts.withColumn("words", parts).withColumn("size", F.size("words")).where("size > 1")

    def span(first: F.Column | int, size: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, size), " ")

    longer = several.where("size > 2").select("lang", "n", F.explode(F.array(
        span(1, F.col("size") - 1), span(2, F.col("size") - 1))).alias("phrase"))
    kept = several.join(longer, ["lang", "phrase", "n"], "left_anti")
    cuts = (kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut", span(1, F.col("cut")).alias("head"),
                    span(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail")))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Products outgrow 64 bits; decimals hold them exactly.
    score = F.expr("cast(1000 as decimal(38,0)) * a * total div (cast(l as decimal(38,0)) * r)")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(sizes, "lang")
              .groupBy("lang", "phrase", "a", "total")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
              .select("lang", "phrase", "a", "low.l", "low.r", F.col("total").alias("n"), "low.score"))
    # First within 64 shares of each language, so that no task ranks all phrases of one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r",
                                                      "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language in the ``documents`` table."""
    return mine_collocations(documents(spark, data_dir))
