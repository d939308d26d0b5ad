"""Sampled segmentations of texts into SentencePiece tokens, without repeats.

All ways to cut a text form a lattice. Gumbel noise is dealt from the top: a
partial segmentation carries the largest perturbed score of all its completions,
so a best-first search emits whole segmentations in the order of a sample
without replacement. Noise comes from a generator seeded by the row's key.

A task builds the lattice of all distinct words of a batch at once, as arrays, and
walks all words of a text together. At each place that a walk passes, the ways not
taken wait as one group with one score, which is opened only if it comes up next.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import U64, documents, id_and_text, mix, slices, span_hashes

#: Segmentations drawn for each text.
SAMPLES = 2
_SPACE = "▁"
_END = -1


class Pieces:
    """A SentencePiece model's pieces as a trie, with log-probabilities that fall with their rank."""

    def __init__(self, model_path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        kept = [i for i in range(model.vocab_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.text = [b""] * model.vocab_size()
        self.score = np.full(model.vocab_size(), -math.inf)
        nodes: dict[int, int] = {}
        piece_of = [-1]
        for i in kept:
            piece, node = model.id_to_piece(i), 0
            for char in piece:
                node = nodes.setdefault(node << 21 | ord(char), len(piece_of))
                if node == len(piece_of):
                    piece_of.append(-1)
            piece_of[node] = i
            self.text[i] = piece.encode()
            self.score[i] = -math.log(2 - model.get_score(i))
        self.score -= math.log(np.exp(self.score).sum())
        self.rare = float(self.score[kept].min())
        for b, i in enumerate(self.bytes.tolist()):
            self.text[i] = bytes([b])
        self.keys = np.array(sorted(nodes))
        self.child = np.array([nodes[k] for k in self.keys.tolist()])
        self.piece_of = np.array(piece_of)

    def matches(self, codes: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) wherever a piece stands in the characters, the longest first; none passes ``stop``."""
        at, end, node = np.arange(len(codes)), np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
        found = []
        while len(at):
            key = node << 21 | codes[end]
            i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[i] == key
            at, end, node = at[known], end[known] + 1, self.child[i[known]]
            whole = self.piece_of[node] >= 0
            found.append((at[whole], end[whole], self.piece_of[node[whole]]))
            more = end < stop[at]
            at, end, node = at[more], end[more], node[more]
        return tuple(np.concatenate(c) for c in zip(*reversed(found), strict=True))

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.text.__getitem__, ids)).decode().replace(_SPACE, " ")[1:]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Lattice:
    """The segmentations of some texts; every place in a distinct word is a node."""

    def __init__(self, texts: list[str], pieces: Pieces):
        self.pieces = pieces
        marked = [_SPACE + t.replace(" ", _SPACE) if t else "" for t in texts]
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        begins = np.cumsum([0] + [len(m) for m in marked])
        # A word is a run of space marks and what follows up to the next run.
        new = codes == ord(_SPACE)
        new[1:] &= ~new[:-1].copy()
        new[begins[:-1][np.diff(begins) > 0]] = True
        starts = np.flatnonzero(new)
        self.first = np.searchsorted(starts, begins)
        sizes = np.diff(np.append(starts, len(codes)))
        _, one, word = np.unique(span_hashes(mix(codes.astype(U64)), starts, starts + sizes),
                                 return_index=True, return_inverse=True)
        codes, sizes = codes[_ranges(starts[one], sizes[one])], sizes[one]
        stop = np.repeat(np.cumsum(sizes), sizes)
        # Nodes are numbered by their distance from the end of the word.
        left = stop - np.arange(len(codes))
        by_distance = np.argsort(left, kind="stable")
        node = np.empty(len(codes), dtype=np.int64)
        node[by_distance] = np.arange(len(codes))
        self.words = node[np.cumsum(sizes) - sizes][word]
        self._edges(codes, stop, node)
        self._weigh(np.flatnonzero(np.diff(left[by_distance], prepend=0)))

    def _edges(self, codes: np.ndarray, stop: np.ndarray, node: np.ndarray) -> None:
        at, end, piece = self.pieces.matches(codes, stop)
        # A character without a piece is written as its bytes.
        bare = np.ones(len(codes), dtype=bool)
        bare[at[end == at + 1]] = False
        bare = np.flatnonzero(bare)
        width = 1 + (codes[bare] > 0x7F) + (codes[bare] > 0x7FF) + (codes[bare] > 0xFFFF)
        raw = codes[bare].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        self.spelled = self.pieces.bytes[np.frombuffer(raw, dtype=np.uint8)]
        at, end = np.append(at, bare), np.append(end, bare + 1)
        score = np.append(self.pieces.score[piece], width * self.pieces.rare)
        # A negative piece tells where in ``spelled`` the bytes of the character begin.
        piece = np.append(piece, width - np.cumsum(width) - 1)
        order = np.argsort(node[at], kind="stable")
        at, end = at[order], end[order]
        self.source, self.piece, self.score = node[at], piece[order], score[order]
        self.width = np.append(np.ones(len(order) - len(bare), dtype=np.int64), width)[order]
        self.target = np.where(end < stop[at], node[np.minimum(end, len(node) - 1)], _END)
        self.out = np.concatenate([[0], np.cumsum(np.bincount(self.source, minlength=len(node)))])

    def _weigh(self, rounds: np.ndarray) -> None:
        """Turn scores into log-probabilities of each way, given its place."""
        mass = np.zeros(len(self.out))  # the last one is the end of a word
        for low, high in zip(rounds, [*rounds[1:], len(self.out) - 1], strict=True):
            ways = slice(self.out[low], self.out[high])
            begin = self.out[low:high] - self.out[low]
            total = self.score[ways] + mass[self.target[ways]]
            top = np.maximum.reduceat(total, begin)
            total = np.exp(total - np.repeat(top, np.diff(self.out[low:high + 1])))
            mass[low:high] = top + np.log(np.add.reduceat(total, begin))
        self.log = self.score + mass[self.target] - mass[self.source]
        self.share = np.exp(self.log)
        # What the other ways of the same place weigh, without subtracting from one.
        likely = self.share > 0.5
        others = np.add.reduceat(np.where(likely, 0, self.share), self.out[:-1]) if len(self.share) else self.share
        with np.errstate(divide="ignore"):
            self.others = np.log(np.where(likely, others[self.source], 1 - self.share))

    def walk(self, nodes: np.ndarray, noise: np.random.Generator) -> np.ndarray:
        """The ways taken from each node to the end of its word, word after word."""
        word, steps = np.arange(len(nodes)), []
        while len(nodes):
            # Long pieces stand first and are the likeliest, so few draws go past the first ways.
            way = self.out[nodes]
            left = noise.random(len(nodes)) - self.share[way]
            past = np.flatnonzero(left >= 0)
            while len(past):
                past = past[way[past] + 1 < self.out[nodes[past] + 1]]
                way[past] += 1
                left[past] -= self.share[way[past]]
                past = past[left[past] >= 0]
            steps.append((word, way))
            nodes = self.target[way]
            more = nodes != _END
            word, nodes = word[more], nodes[more]
        if not steps:
            return np.zeros(0, dtype=np.int64)
        word, way = (np.concatenate(c) for c in zip(*steps, strict=True))
        return way[np.argsort(word, kind="stable")]

    def sample(self, text: int, count: int, seed: int | str) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``count`` distinct segmentations: (ids, log-probability, inclusion probability)."""
        words = self.words[self.first[text]:self.first[text + 1]]
        if not len(words):
            return [(np.zeros(0, dtype=np.int64), 0.0, 1.0)]
        noise = np.random.default_rng(int.from_bytes(str(seed).encode()))

        def below(best: float, mass: np.ndarray) -> np.ndarray:
            """Largest perturbed scores of groups with these log-probabilities, given that none passes ``best``."""
            return best - np.logaddexp(0, best - mass + np.log(noise.standard_exponential(np.shape(mass))))

        best, path, since = float(noise.gumbel()), self.walk(words, noise), 0
        waiting: list[tuple] = []  # (score, path, log-probability before each step, step, ways taken before)
        done, limit = [], -math.inf
        while True:
            before = np.concatenate([[0.0], np.cumsum(self.log[path])])
            done.append((float(before[-1]), path))
            scores = below(best, before[since:-1] + self.others[path[since:]])
            # No more groups can be needed than segmentations are left to emit.
            need = count + 1 - len(done)
            top = np.argpartition(scores, -need)[-need:] if len(scores) > need else np.arange(len(scores))
            waiting += [(float(scores[i]), path, before, since + int(i), [int(path[since + i])])
                        for i in top if scores[i] > -math.inf]
            if not waiting:
                break
            chosen = max(range(len(waiting)), key=lambda i: waiting[i][0])
            best, path, before, since, taken = waiting.pop(chosen)
            if len(done) == count:
                limit = best  # the first one left out sets the inclusion probabilities
                break
            node = self.source[path[since]]
            ways = np.setdiff1d(np.arange(self.out[node], self.out[node + 1]), taken)
            log = self.log[ways]
            share = np.exp(log - log.max())
            i = int(noise.choice(len(ways), p=share / share.sum()))
            if len(ways) > 1:
                rest = before[since] + log.max() + math.log(np.delete(share, i).sum() or 5e-324)
                waiting.append((float(below(best, rest)), path, before, since, [*taken, int(ways[i])]))
            # The rest of this word, then all later ones, are drawn anew.
            word = np.count_nonzero(self.target[path[:since]] == _END)
            later = self.target[ways[i]]
            nodes = words[word + 1:] if later == _END else np.append(later, words[word + 1:])
            path = np.concatenate([path[:since], ways[i:i + 1], self.walk(nodes, noise)])
            since += 1
        return [(self._ids(path), mass,
                 1.0 if limit == -math.inf else -math.expm1(-math.exp(min(mass - limit, 700))))
                for mass, path in done]

    def _ids(self, path: np.ndarray) -> np.ndarray:
        piece = self.piece[path]
        if (piece >= 0).all():
            return piece
        width = self.width[path]
        ids, spelled = np.repeat(piece, width), np.repeat(piece < 0, width)
        rare = piece < 0
        ids[spelled] = self.spelled[_ranges(-piece[rare] - 1, width[rare])]
        return ids


def sample_segmentations(docs: DataFrame, model_path: str, count: int = SAMPLES) -> DataFrame:
    """(doc_id, samples, decoded) of every row of ``docs`` (columns doc_id and text).

    ``samples`` holds up to ``count`` distinct segmentations in the order drawn,
    each with its token ids, log-probability and inclusion probability;
    ``decoded`` tells whether all of them decode to the text (the mark that the
    vocabulary writes for a space reads as a space). A null or empty text has one
    empty segmentation. Equal ids and texts give equal samples, and other columns
    are ignored.
    """
    pieces = Pieces(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("log_probability", pa.float64()),
                                   ("inclusion", pa.float64())]))
        for part in slices(batches, max_bytes=1 << 20):
            texts = part.column("text").to_pylist()
            lattice = Lattice(texts, pieces)
            samples, decoded = [], []
            for i, (key, text) in enumerate(zip(part.column("doc_id").to_pylist(), texts, strict=True)):
                drawn = lattice.sample(i, count, str(key))
                decoded.append(all(pieces.decode(s[0].tolist()) == text.replace(_SPACE, " ") for s in drawn))
                samples.append([{"ids": ids.astype(np.int32), "log_probability": mass, "inclusion": inclusion}
                                for ids, mass, inclusion in drawn])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(samples, kind), pa.array(decoded)],
                                             ["doc_id", "samples", "decoded"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, samples array<struct<ids:array<int>,log_probability:double,inclusion:double>>, "
             "decoded boolean")


def document_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Draw segmentations of every document; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return sample_segmentations(documents(spark, data_dir), f"{folder}/piece_bpe_32k.model").withColumn(
        "n_tokens", F.transform("samples", lambda s: F.size(s["ids"])))
