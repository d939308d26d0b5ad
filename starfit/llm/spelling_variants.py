"""Group spelling variants: words one edit apart, the rarer pointing to the commoner.

Comparing every two words would take a product of the vocabulary. Instead the
letters of each word are reduced to a few symbols. Each reduced word is spelled
in every way one edit away (a symbol deleted, replaced or inserted), and these
spellings are joined to the reduced vocabulary. Words one edit apart always meet
that way, since an edit of a word is one edit, or none, of its reduced form. Words
that meet by chance are told apart on their own letters.

Spellings are never written out: the hash of each follows from sums over the
word, so a word of L letters costs about ten times L numbers, however long it
is. Pairs stay rows throughout; no list of neighbours is built.

A null or empty text has no words, repeated rows count each time, a null doc_id
reads as an empty text in the hash that picks typing errors, and an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import documents, mix, powers
from starfit.session import materialize

U64 = np.uint64
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITAL_ACCENTS = "[\\u00C0-\\u00DE]"
N_SYMBOLS = 5
#: Letters from common to rare, dealt to the symbols forth and back so that none is crowded.
BY_FREQUENCY = "etaoinshrdlucmfwypvbgkjqxz"


def symbol_table(n_symbols: int = N_SYMBOLS) -> np.ndarray:
    """The symbol of each Latin-1 letter."""
    table = np.arange(256) % n_symbols
    for place, letter in enumerate(BY_FREQUENCY):
        turn, step = divmod(place, n_symbols)
        table[ord(letter)] = step if turn % 2 == 0 else n_symbols - 1 - step
    return table


def reduced_hashes(words: pa.Array, n_symbols: int = N_SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the reduced form of each word, and every spelling one edit away from it.

    Returns (hash of each reduced word, word number of each spelling, hash of each spelling).
    The reduced word itself is among its spellings; none is listed twice.
    """
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), dtype=np.uint8)
    symbol = symbol_table(n_symbols)[letters]
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - (ends - lengths)[owner]
    up, down = powers(int(lengths.max(initial=0)) + 2), powers(2, inverse=True)[1]
    values = np.random.default_rng(1).integers(0, 2**64, n_symbols, dtype=U64)
    # A word's sum is value * power of its place; ``before`` and ``after`` leave out one place.
    own = values[symbol] * up[place]
    total = np.concatenate([np.zeros(1, U64), np.cumsum(own, dtype=U64)])
    whole = total[ends] - total[ends - lengths]
    before = total[:-1] - total[ends - lengths][owner]
    after = whole[owner] - before - own

    first = place == 0
    previous = np.roll(symbol, 1)
    dropped = first | (symbol != previous)
    numbers = [np.arange(len(words)), owner[dropped]]
    sums = [whole, (before + after * down)[dropped]]
    sizes = [lengths, lengths[owner[dropped]] - 1]
    for s in range(n_symbols):
        other = symbol != s
        numbers += [owner[other], owner[other], np.arange(len(words))]
        sums += [(before + values[s] * up[place] + after)[other],
                 (before + values[s] * up[place] + (own + after) * up[1])[other],
                 whole + values[s] * up[lengths]]
        sizes += [lengths[owner[other]], lengths[owner[other]] + 1, lengths + 1]

    def hashed(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mix(sums + sizes.astype(U64) * U64(0xD6E8FEB86659FD93)).view(np.int64)

    return hashed(whole, lengths), np.concatenate(numbers), hashed(np.concatenate(sums), np.concatenate(sizes))


def typed_words(docs: DataFrame, typo_every: int = 97) -> DataFrame:
    """Every run of letters in the texts, one row each; one in ``typo_every`` loses a letter.

    Only A-Z are lower-cased. Which runs and letters go follows from the crc32 of doc_id and run.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                       F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    # lower() is fast but would change accented capitals too; the few runs with any take the slow way.
    lower = F.when(F.col("run").rlike(CAPITAL_ACCENTS),
                   F.translate("run", ascii_uppercase, ascii_lowercase)).otherwise(F.lower("run"))
    hashed = runs.select("id", lower.alias("run")).withColumn("h", F.crc32(F.concat_ws(":", "id", "run")))
    gone = (F.col("h") % F.length("run")).cast("int")
    short = F.concat(F.substring("run", F.lit(1), gone), F.substring("run", gone + 2, F.length("run")))
    return hashed.select(F.when(F.col("h") % typo_every == 0, short).otherwise(F.col("run")).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` holds id (unique), word and n, and should be stored. Returns word, n, near_word, near_n.
    """
    def spell(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                reduced, number, spellings = reduced_hashes(part.column("word").cast(pa.string()))
                if every:
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(number)),
                                                      pa.array(spellings)], ["id", "key"])
                else:
                    yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), pa.array(reduced)],
                                                     ["near_word", "near_n", "key"])

    spelled = words.select("id", "word").mapInArrow(lambda it: spell(it, True), "id long, key long")
    reduced = words.select("word", "n").mapInArrow(lambda it: spell(it, False),
                                                   "near_word string, near_n long, key long")
    return (spelled.join(reduced, "key").drop("key").join(words, "id")
            .where((F.levenshtein("word", "near_word", 1) == 1))
            .select("word", "n", "near_word", "near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word reached from each word of ``forms`` (word, form) by going from form to form.

    A form is at least twice as frequent as its word, so chains end; each round doubles the stride.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.select("word", "root").join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"),
                                    F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def group_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Each word of ``docs`` with its commoner form and the root of its group.

    Words have at least ``min_length`` letters and ``min_count`` occurrences. The form
    is the most frequent near word (ties: the first in letter order) if it is at least
    twice as frequent as the word. Returns word, n, n_near, form, form_n and root.
    """
    words = materialize(
        typed_words(docs).where(F.length("word") >= min_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
        .withColumn("id", F.monotonically_increasing_id()), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near_word").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    clear = -F.col("best.minus_n") >= 2 * F.col("n")
    joined = materialize(
        words.select("word", "n").join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.when(clear, F.col("best.form")).alias("form"),
                F.when(clear, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = follow_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(documents(spark, data_dir))
