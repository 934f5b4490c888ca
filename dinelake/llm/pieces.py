"""SentencePiece encoding with merge-dropout, and decoding.

A text is cut before each run of spaces; no piece crosses such a cut.  Within a chunk the
agenda merges the best pair of neighbouring pieces again and again.  With dropout, a keyed
hash decides for each candidate merge whether it is skipped, so one text can have different
pieces under different seeds, yet the same ones whenever a task is repeated.  Every result
decodes to the exact text.
"""

from __future__ import annotations

import copy
import heapq
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession

from dinelake.llm.common import map_texts, packed, read_table

SPACE = "▁"
CHUNK = re.compile(" +[^ ]*")
#: Chunks up to this many characters are merged side by side; longer ones one at a time.
SHORT_CHUNK = 32
#: Words whose skipped merges are drawn together.
WORDS_AT_ONCE = 1 << 17
NONE = np.float32(-np.inf)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _step(start: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """One number for a merge: where in the chunk it starts and the piece that it makes."""
    return start.astype(np.uint64) << np.uint64(32) | piece.astype(np.uint64)


@dataclass
class Lists:
    """Many short lists of numbers, one after another in ``flat``."""

    flat: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def joined(parts: list[Lists]) -> Lists:
        return Lists(np.concatenate([p.flat for p in parts]), np.concatenate([p.sizes for p in parts]))

    def each(self) -> list[np.ndarray]:
        return np.split(self.flat, np.cumsum(self.sizes)[:-1])

    def take(self, which: np.ndarray) -> Lists:
        sizes = self.sizes[which]
        starts = (np.cumsum(self.sizes) - self.sizes)[which]
        return Lists(self.flat[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())], sizes)


class PieceCodec:
    """Encodes and decodes with the merge pieces of a SentencePiece model.

    Each place in a text draws its own skipped merges.  Where none of the merges that a chunk
    takes without dropout is skipped, its pieces are the same as without, so they are worked
    out once for all these places.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(names) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the model has pieces that go on after a space within them")
        self.seed = seed
        self.limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [p.replace(SPACE, " ").encode() if p in ids else b"" for p in names]
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        #: Piece of each character, or -1 where it takes several byte pieces.
        self.character = np.full(0x110000, -1, np.int32)
        self.character[:128] = self.bytes[:128]
        for piece, i in ids.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i
        self.character[ord(" ")], self.character[ord(SPACE)] = ids[SPACE], -1
        merges = {(ids[p[:i]], ids[p[i:]]): merged for p, merged in ids.items() for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids}
        pairs = np.array([(a * size + b, merged) for (a, b), merged in merges.items()], np.int64).reshape(-1, 2)
        pairs = pairs[pairs[:, 0].argsort()]
        self.size, self.pairs, self.merged = size, pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self.scores = np.array([lib.get_score(i) for i in range(size)], np.float32)
        #: The same codec without dropout.
        self.whole = copy.copy(self)
        self.whole.limit = np.uint64(0)

    def candidates(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of merging ``left`` with ``right``, and the pieces; no score if there is none or it is skipped.

        ``start`` (the place of the left piece in its chunk) and ``key`` decide with the piece
        whether it is skipped.
        """
        pair = left.astype(np.int64) * self.size + right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        piece = self.merged[place]
        score = np.where((self.pairs[place] == pair) & (left >= 0) & (right >= 0), self.scores[piece], NONE)
        if self.limit:
            score[self.skipped(key, _step(start, piece))] = NONE
        return score, piece

    def skipped(self, key: np.ndarray, step: np.ndarray) -> np.ndarray:
        return _mixed(key ^ step) < self.limit

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[np.searchsorted(self.pairs, left.astype(np.int64) * self.size + right)]

    def side_by_side(self, pieces: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of chunks of equal length, one merge of each chunk at a time, and these merges.

        A piece stands where it starts; all other places hold -1, and 0 where there is no merge.
        """
        n, length = pieces.shape
        pieces = np.concatenate([pieces, np.full((n, 1), -1, np.int32)], axis=1)
        after, before = (np.tile(np.arange(length + 1, dtype=np.int32) + by, (n, 1)) for by in (1, -1))
        scores, made = self.candidates(pieces[:, :-1], pieces[:, 1:], np.arange(length), keys[:, None])
        steps, rows, turn = np.zeros((n, length), np.uint64), np.arange(n), 0
        while True:
            at = scores[rows].argmax(axis=1)
            go = scores[rows, at] != NONE
            rows, at = rows[go], at[go]
            if not len(rows):
                return pieces[:, :-1], steps
            merged, gone = made[rows, at], after[rows, at]
            steps[rows, turn] = _step(at, merged)
            turn += 1
            right = after[rows, gone]
            pieces[rows, at], pieces[rows, gone], scores[rows, gone] = merged, -1, NONE
            after[rows, at], before[rows, right] = right, at
            scores[rows, at], made[rows, at] = self.candidates(merged, pieces[rows, right], at, keys[rows])
            left = before[rows, at]
            has = left >= 0
            own, left = rows[has], left[has]
            scores[own, left], made[own, left] = self.candidates(pieces[own, left], merged[has], left, keys[own])

    def one_by_one(self, chunk: str, key: np.uint64, steps: list[np.uint64] | None = None) -> np.ndarray:
        """The pieces of one chunk of any length and any characters, by a queue of candidates.

        The merges are added to ``steps``.
        """
        pieces, starts = [], []
        for i, c in enumerate(chunk):
            own = [int(self.character[ord(c)])]
            own = own if own[0] >= 0 else [self.bytes[b] for b in c.encode()]
            pieces += own
            starts += [i] * len(own)
        pieces, starts = np.array(pieces, np.int32), np.array(starts, np.int32)
        after, before, alive = np.arange(1, len(pieces) + 1), np.arange(-1, len(pieces) - 1), np.ones(len(pieces), bool)
        first, _ = self.candidates(pieces[:-1], pieces[1:], starts[:-1], np.broadcast_to(key, len(pieces) - 1))
        agenda = [(-float(first[i]), int(i), int(pieces[i]), int(pieces[i + 1])) for i in np.flatnonzero(first != NONE)]
        heapq.heapify(agenda)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if not alive[i] or j >= len(pieces) or (pieces[i], pieces[j]) != (left, right):
                continue
            pieces[i] = self.merge(pieces[i : i + 1], pieces[j : j + 1])[0]
            if steps is not None:
                steps.append(_step(starts[i], pieces[i]))
            alive[j], after[i] = False, after[j]
            if after[i] < len(pieces):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(pieces):
                    score = self.candidates(pieces[a : a + 1], pieces[b : b + 1], starts[a : a + 1], np.array([key]))[0][0]
                    if score != NONE:
                        heapq.heappush(agenda, (-float(score), int(a), int(pieces[a]), int(pieces[b])))
        return pieces[alive]

    def chunks(self, chunks: list[str], keys: np.ndarray) -> tuple[Lists, Lists]:
        """The pieces of each chunk, and its merges."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        ends = np.cumsum(lengths)
        characters = self.character[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)]
        plain = (lengths <= SHORT_CHUNK) & (np.minimum.reduceat(characters, ends - lengths) >= 0)
        order, pieces, steps = [], [], []
        for length in np.unique(lengths[plain]):
            some = np.flatnonzero(plain & (lengths == length))
            own, merges = self.side_by_side(characters[(ends[some] - length)[:, None] + np.arange(length)], keys[some])
            order.append(some)
            pieces.append(Lists(own[own >= 0], (own >= 0).sum(axis=1)))
            steps.append(Lists(merges[merges > 0], (merges > 0).sum(axis=1)))
        for i in np.flatnonzero(~plain).tolist():
            merges: list[np.uint64] = []
            own = self.one_by_one(chunks[i], keys[i], merges)
            order.append(np.array([i]))
            pieces.append(Lists(own, np.array([len(own)])))
            steps.append(Lists(np.array(merges, np.uint64), np.array([len(merges)])))
        back = np.argsort(np.concatenate(order))
        return Lists.joined(pieces).take(back), Lists.joined(steps).take(back)

    def with_skips(self, which: np.ndarray, keys: np.ndarray, steps: Lists) -> np.ndarray:
        """The words that skip a merge of their chunk; ``which`` names the chunk of each word."""
        found = []
        for first in range(0, len(which), WORDS_AT_ONCE):
            own = steps.take(which[first : first + WORDS_AT_ONCE])
            word = np.repeat(np.arange(first, first + len(own.sizes)), own.sizes)
            found.append(np.unique(word[self.skipped(keys[word], own.flat)]))
        return np.concatenate(found)

    def encode(self, texts: Iterable[str], names: Iterable[object]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces of the texts in one array, and where each text's pieces end.

        ``names`` (such as a doc_id for each text), the place in the text and the seed choose
        the merges that are skipped.
        """
        words, counts = [], []
        for text in texts:
            own = CHUNK.findall(" " + text) if text else []
            words += own
            counts.append(len(own))
        ends = np.cumsum(counts, dtype=np.int64)
        if not words:
            return np.zeros(0, np.int32), ends
        chunks = list(dict.fromkeys(words))
        which = np.fromiter(map(dict(zip(chunks, range(len(chunks)))).__getitem__, words), np.int64, len(words))
        done, steps = self.whole.chunks(chunks, np.zeros(len(chunks), np.uint64))
        if self.limit:
            keys = np.fromiter((xxhash.xxh3_64_intdigest(str(name).encode(), seed=self.seed) for name in names), np.uint64, len(counts))
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(ends - counts, counts).astype(np.uint64)
            keys = _mixed(np.repeat(keys, counts) + place)
            other = self.with_skips(which, keys, steps)
            if len(other):
                which[other] = len(chunks) + np.arange(len(other))
                done = Lists.joined([done, self.chunks([words[i] for i in other.tolist()], keys[other])[0]])
        out = done.take(which)
        return out.flat, np.concatenate([[0], np.cumsum(out.sizes)])[ends]

    def decode(self, pieces: Iterable[int]) -> bytes:
        """The UTF-8 text of the pieces, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, pieces))[1:]


@lru_cache(maxsize=1)
def kept_codec(model: bytes, dropout: float, seed: int) -> PieceCodec:
    """A codec that the worker keeps for its next tasks."""
    return PieceCodec(model, dropout, seed)


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """document (the input row), doc_id, pieces (array of piece ids), n_pieces and lossless.

    ``lossless`` tells whether the pieces were decoded again to the exact text.  A null or
    empty text has no pieces.  The model file is read once, where the job is started.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        codec = kept_codec(model.value, dropout, seed)
        names = [xxhash.xxh3_64_intdigest(text) for text in texts]
        pieces, ends = codec.encode([text.decode() for text in texts], names)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        exact = [codec.decode(pieces[a:b].tolist()) == text for text, a, b in zip(texts, starts, ends)]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([starts[:1], ends]), pa.int32()), pa.array(pieces, pa.int32()))
        return {"pieces": lists, "n_pieces": pa.array(ends - starts, pa.int64()), "lossless": pa.array(exact)}

    return map_texts(packed(docs), work, "pieces array<int>, n_pieces long, lossless boolean", ["document", "doc_id"])


def encoded_documents(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as pieces, with one in ten candidate merges skipped."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("document")
