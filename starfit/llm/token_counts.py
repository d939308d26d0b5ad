"""Token counts of documents under a SentencePiece BPE vocabulary.

Byte-pair merges never join what the vocabulary has no piece for, so a text
falls into short independent sequences (about one a word). A task holds all
distinct sequences of a batch as ragged arrays and, round by round, merges the
best pair of every sequence at once; the symbols that survive are the tokens.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import documents, id_and_text, slices, text_buffers

#: A context of this many tokens is what ``over_limit`` is measured against.
TOKEN_LIMIT = 4096
#: Distinct words a task remembers between batches.
CACHE_WORDS = 600_000
#: Sequences longer than this merge through a heap: rounds would cost their square.
LONG_SEQUENCE = 256

_SPACE = "▁"
_NONE = np.int64(2**62)


class PieceVocabulary:
    """The merge rules of a SentencePiece BPE model: which pairs join, and how early."""

    def __init__(self, model_path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.ids: dict[str, int] = {}
        scores = []
        for i in range(model.vocab_size()):
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i):
                continue
            self.ids[model.id_to_piece(i)] = len(scores)
            scores.append(model.get_score(i))
        # Characters without a piece get ids above the pieces as they turn up.
        order = np.unique(-np.array(scores), return_inverse=True)[1]
        rules = {}
        for piece, joined in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                left = self._char(piece[0]) if cut == 1 and left is None else left
                right = self._char(piece[-1]) if cut == len(piece) - 1 and right is None else right
                if left is not None and right is not None:
                    rules[left << 32 | right] = (int(order[joined]), joined)
        self.rules = rules
        keys = np.array(sorted(rules), dtype=np.int64)
        self._keys = keys
        self._ranks = np.array([rules[k][0] for k in keys.tolist()], dtype=np.int64)
        self._joined = np.array([rules[k][1] for k in keys.tolist()], dtype=np.int64)
        pairs = {a + b for piece in self.ids for a, b in zip(piece, piece[1:], strict=False)}
        self._touching = np.array(sorted(ord(p[0]) << 32 | ord(p[1]) for p in pairs), dtype=np.int64)
        self._of_char = np.arange(1 << 24, (1 << 24) + 0x110000, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i

    @staticmethod
    def _char(char: str) -> int:
        return (1 << 24) + ord(char)

    def _rules_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, joined symbol) of each pair; the rank is ``_NONE`` where nothing joins."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = self._keys[at] == keys
        return np.where(known, self._ranks[at], _NONE), self._joined[at]

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; spaces are written as the vocabulary's mark."""
        if not words:
            return np.zeros(0, dtype=np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"),
                              dtype=np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        symbols = self._of_char[codes]
        # A sequence ends with its word, and wherever no piece holds both neighbours.
        pairs = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self._touching, pairs), len(self._touching) - 1)
        cut = np.ones(len(codes), dtype=bool)
        cut[1:] = (self._touching[at] != pairs) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(cut)
        size = np.diff(np.append(first, len(codes)))
        tokens = np.zeros(len(words), dtype=np.int64)

        def finish(rest: np.ndarray, owners: np.ndarray) -> None:
            # A character without a piece becomes one token for each of its UTF-8 bytes.
            char = rest - (1 << 24)
            each = np.where(char < 0, 1, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF))
            np.add.at(tokens, owners, each)

        for s in np.flatnonzero(size > LONG_SEQUENCE):
            rest = self._merge_long(symbols[first[s]:first[s] + size[s]].tolist())
            finish(np.array(rest, dtype=np.int64), np.full(len(rest), owner[first[s]]))
        single = np.repeat(size == 1, size)
        finish(symbols[single], owner[single])
        keep = np.repeat((size > 1) & (size <= LONG_SEQUENCE), size)
        symbols, owner, cut = symbols[keep], owner[keep], cut[keep]
        if len(symbols) == 0:
            return tokens

        rank, joined = np.full(len(symbols), _NONE), np.zeros(len(symbols), dtype=np.int64)
        rank[:-1], joined[:-1] = self._rules_of(symbols[:-1], symbols[1:])
        rank[:-1][cut[1:]] = _NONE
        rank[-1] = _NONE
        while len(symbols):
            first = np.flatnonzero(cut)
            place = np.where(rank < _NONE, rank << 32 | np.arange(len(symbols)), _NONE)
            best = np.minimum.reduceat(place, first)
            active = best < _NONE
            size = np.diff(np.append(first, len(symbols)))
            done = np.repeat(~active, size)
            finish(symbols[done], owner[done])
            left = best[active] & 0xFFFFFFFF
            symbols[left] = joined[left]
            ends = np.append(cut[1:], True)
            ends[left] = ends[left + 1]
            keep = ~done
            keep[left + 1] = False
            where = np.cumsum(keep) - 1
            symbols, owner, cut = symbols[keep], owner[keep], cut[keep]
            rank, joined, ends = rank[keep], joined[keep], ends[keep]
            left = where[left]
            before = left[~cut[left]] - 1
            changed = np.concatenate([left, before])
            changed = changed[~ends[changed]]
            rank[left] = _NONE
            rank[changed], joined[changed] = self._rules_of(symbols[changed], symbols[changed + 1])
        return tokens

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long sequence, best pair first from a heap."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < n and (rule := self.rules.get(symbols[i] << 32 | symbols[j])):
                heapq.heappush(heap, (rule[0], i, symbols[i], symbols[j], rule[1]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, left, right, joined = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [s for s in symbols if s >= 0]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (columns doc_id and text).

    The counts are those of the SentencePiece library for a BPE model that adds
    a leading space and keeps all white space, without begin and end marks. A
    null or empty text has 0 tokens, repeated rows are counted each for itself,
    and other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tempfile
        with tempfile.NamedTemporaryFile(suffix=".model") as copy:
            copy.write(model)
            copy.flush()
            vocabulary = PieceVocabulary(copy.name)
        spaced = re.compile(" +[^ ]*")
        seen: dict[str, int] = {}
        for part in slices(batches):
            # "a b" is read as " a b"; a run of spaces stays with the word behind it.
            texts = [(" " + t).replace(_SPACE, " ") if t else "" for t in part.column("text").to_pylist()]
            lists = [spaced.findall(t) if "  " in t else t.split(" ")[1:] for t in texts]
            if len(seen) > CACHE_WORDS:
                seen.clear()
            new = list(set().union(*lists).difference(seen))
            marked = [(w if w[:1] == " " else " " + w).replace(" ", _SPACE) for w in new]
            seen.update(zip(new, vocabulary.count(marked).tolist(), strict=True))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array(np.diff(text_buffers(part.column("text"))[0])),
                pa.array([sum(map(seen.__getitem__, found)) for found in lists], pa.int64()),
            ], names=["doc_id", "n_bytes", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Size every document in bytes and tokens, and mark those beyond one context.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model`` (default: TOKENIZER_DIR).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(documents(spark, data_dir), f"{folder}/piece_bpe_32k.model")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
