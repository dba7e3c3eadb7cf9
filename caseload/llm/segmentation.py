"""The best segmentations of texts into SentencePiece pieces, and decoding.

The pieces that fit a text form a lattice. A forward Viterbi pass gives the best score from the
start to every place, which is the exact rest cost of an A-star search that runs backward from
the end, so the search yields segmentations in order of their scores. No piece crosses from a
word into the white space after it: the lattice falls apart into words, each searched once, and
a text's best segmentations combine those of its words. Only the few words whose second choice costs
least ever take another than their best, so every other word needs no more than its best segmentation
and that cost. Ordinary words are searched many at a time: the same forward pass then keeps the best few
ways to every place, not only the best one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import nsmallest
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Characters of the words whose segmentations a worker keeps.
_CACHED_CHARACTERS = 2_000_000
# Words searched at a time, and their greatest length.
_WORDS_AT_ONCE, _ORDINARY_LENGTH = 4_000, 24

Segmentation = tuple[float, tuple[int, ...]]


class _Lattice(NamedTuple):
    """The arcs of many words. Places are those of the words joined, each with a place for its end."""

    first: np.ndarray  # of each word
    last: np.ndarray
    plain: np.ndarray  # whether each character has a piece of its own
    offset: np.ndarray  # of each place in its word
    start: np.ndarray  # of each arc
    end: np.ndarray
    piece: np.ndarray  # its id, or -1 - the code of a character without a piece
    score: np.ndarray
    bounds: list[int]  # between groups of arcs, whose earlier ones come first in a forward pass


def _ordinary(words: Iterable[str]) -> Iterator[list[str]]:
    """The words that are searched together, some at a time."""
    found = [w for w in words if len(w) <= _ORDINARY_LENGTH]
    return (found[at : at + _WORDS_AT_ONCE] for at in range(0, len(found), _WORDS_AT_ONCE))


def default_piece_model() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Segmenter:
    """Finds the ``n`` segmentations of highest total score.

    A character that no piece covers is written as the pieces of its UTF-8 bytes, or as the
    unknown piece where the model has none, at a lower score than any ordinary piece.
    """

    def __init__(self, model_file: str, n: int):
        self.model, self.n = _piece_model(model_file), n
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        for i in range(self.model.get_piece_size()):
            if self.model.is_byte(i):
                self.bytes[int(self.model.id_to_piece(i)[1:-1], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                self.pieces[self.model.id_to_piece(i)] = i, self.model.get_score(i)
        # Beginnings of pieces: where none fits, no longer piece does.
        self.begun = {piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)}
        self.worst = -float(self.model.get_piece_size())
        # Of each word: best score, cost of the second choice, ids of the best.
        self.words: dict[str, tuple[float, float, bytes]] = {}
        self.cached = 0
        self._number_beginnings()

    def _number_beginnings(self) -> None:
        """Arrays that lead from the beginning of a piece (0 is the empty one) and a character's code
        to the beginning that is longer by it, and from there to its piece, if it is one."""
        begun = sorted(self.begun)
        number = {"": 0} | {part: i for i, part in enumerate(begun, 1)}
        characters = sorted({part[-1] for part in begun})
        # 0 is the code of characters that are in no piece.
        self.code_of = np.zeros(0x110000, np.uint16 if len(characters) < 1 << 16 else np.uint32)
        self.code_of[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.covered = np.array([False, *[c in self.pieces for c in characters]])
        steps = [number[part[:-1]] * len(self.covered) + int(self.code_of[ord(part[-1])]) for part in begun]
        order = np.argsort(steps)
        self.steps, self.longer = np.array(steps, np.int64)[order], order + 1
        pieces = [(-1, 0.0), *[self.pieces.get(part, (-1, 0.0)) for part in begun]]
        self.piece_of, self.score_of = np.array([i for i, _ in pieces], "<i4"), np.array([x for _, x in pieces])

    def _uncovered(self, character: str) -> tuple[int, ...]:
        data = character.encode("utf-8", "replace")
        return tuple(self.bytes[b] for b in data) if self.bytes else (self.model.unk_id(),)

    def search(self, word: str) -> list[Segmentation]:
        """The best segmentations of one word as (score, ids), best first; ties as they are found."""
        pieces, begun = self.pieces, self.begun
        best = [0.0] + [-np.inf] * len(word)
        arcs: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(word) + 1)]
        for start, character in enumerate(word):
            for end in range(start + 1, len(word) + 1):
                part = word[start:end]
                if part in pieces:
                    piece, score = pieces[part]
                    arcs[end].append((start, score, (piece,)))
                    if best[start] + score > best[end]:
                        best[end] = best[start] + score
                elif part not in begun:
                    break
            if character not in self.pieces:
                arcs[start + 1].append((start, self.worst, self._uncovered(character)))
                best[start + 1] = max(best[start + 1], best[start] + self.worst)
        # Each entry: minus the best total through it, its place, the score of what lies behind it, and
        # that as a chain of (ids, rest). Totals are exact and no segmentation is in two entries, so the
        # n first entries suffice.
        agenda, found = [(-best[-1], len(word), 0.0, None)], []
        while agenda and len(found) < self.n:
            _, place, score, chain = agenda.pop(0)
            if not place:
                ids = []
                while chain:
                    own, chain = chain
                    ids += own
                found.append((score, tuple(ids)))
                continue
            agenda += [(-(best[start] + arc + score), start, arc + score, (own, chain)) for start, arc, own in arcs[place]]
            agenda.sort(key=itemgetter(0))
            del agenda[self.n - len(found) :]
        return found

    def _lattice(self, words: list[str], uncovered: bool = False) -> _Lattice:
        """The pieces that fit the words, and with ``uncovered`` an arc for each character without a piece."""
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes + 1) - sizes - 1
        characters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = self.code_of[characters]
        # Places are those of the joined words; the one after a word is its end.
        inside = np.ones(len(codes), bool)
        inside[first + sizes] = False
        offset = np.arange(len(codes)) - np.repeat(first, sizes + 1)
        at, begun, arcs, length = np.flatnonzero(inside), 0, [], 0
        while len(at):
            step = begun * len(self.covered) + codes[at + length].astype(np.int64)
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            fits = (self.steps[found] == step) & inside[at + length]
            at, begun, length = at[fits], self.longer[found[fits]], length + 1
            whole = self.piece_of[begun] >= 0
            arcs.append((at[whole], at[whole] + length, self.piece_of[begun[whole]], self.score_of[begun[whole]]))
        if uncovered:
            at = np.flatnonzero(inside & ~self.covered[codes])
            arcs.append((at, at + 1, -1 - characters[at].astype("<i4"), np.full(len(at), self.worst)))
        start, end, piece, score = map(np.concatenate, zip(*arcs, strict=True))
        # In groups by place in the word and length, no two arcs of a group end at the same place.
        group = (offset[end] * (_ORDINARY_LENGTH + 1) + end - start).astype(np.uint16)
        order = np.argsort(group, kind="stable")
        bounds = np.flatnonzero(np.diff(group[order].astype(int), prepend=-1, append=-1)).tolist()
        plain = np.logical_and.reduceat(self.covered[codes] | ~inside, first)
        return _Lattice(first, first + sizes, plain, offset, start[order], end[order], piece[order], score[order], bounds)

    def best_of_each(self, words: list[str]) -> Iterator[tuple[float, float, bytes] | None]:
        """For each word the best score, what the second choice costs, and the ids of the best.
        ``None`` where the two are equal."""
        lattice = self._lattice(words, uncovered=True)
        start, end, piece = lattice.start, lattice.end, lattice.piece
        best, second = np.full((2, len(lattice.offset)), -np.inf)
        way = np.zeros(len(best), np.int64)
        best[lattice.first] = 0.0
        for a, b in pairwise(lattice.bounds):
            begins, ends, score = start[a:b], end[a:b], lattice.score[a:b]
            total, there = best[begins] + score, best[ends]
            best[ends] = np.maximum(total, there)
            second[ends] = np.maximum(np.minimum(total, there), np.maximum(second[begins] + score, second[ends]))
            better = total > there
            way[ends[better]] = np.arange(a, b)[better]
        width = int((lattice.last - lattice.first).max())
        ids, left = np.zeros((len(words), width), "<i4"), np.full(len(words), width)
        rows, places = np.arange(len(words)), lattice.last
        while len(rows):
            arc = way[places]
            left[rows] -= 1
            ids[rows, left[rows]] = piece[arc]
            more = lattice.offset[start[arc]] > 0
            rows, places = rows[more], start[arc][more]
        scores, others, data = best[lattice.last], second[lattice.last], ids.tobytes()
        found = zip(scores.tolist(), (scores - others).tolist(), left.tolist(), lattice.plain.tolist(), strict=True)
        for row, (score, cost, begin, plain) in enumerate(found):
            own = data[4 * (row * width + begin) : 4 * (row + 1) * width]
            if not plain:
                parts = [self._uncovered(chr(-1 - i)) if i < 0 else (i,) for i in ids[row, begin:].tolist()]
                own = np.array([i for part in parts for i in part], "<i4").tobytes()
            yield (score, cost, own) if cost else None

    def search_ordinary(self, words: list[str]) -> Iterator[list[tuple[float, bytes]] | None]:
        """For each word what ``search`` finds, with ids as bytes. ``None`` where equal scores leave the
        order open, or where a character has no piece of its own."""
        kept = self.n + 1
        lattice = self._lattice(words)
        offset, start, end, piece = lattice.offset, lattice.start, lattice.end, lattice.piece
        best, way = np.full((kept, len(offset)), -np.inf), np.zeros((kept, len(offset)), np.int64)
        best[0, lattice.first] = 0.0
        for a, b in pairwise(lattice.bounds):
            begins, ends, score = start[a:b], end[a:b], lattice.score[a:b]
            for rank in range(kept):
                total, own = best[rank, begins] + score, np.arange(a, b) * kept + rank
                if rank and not (total > -np.inf).any():
                    break
                for place in range(rank, kept):
                    there, its = best[place, ends], way[place, ends]
                    better = total > there
                    best[place, ends], way[place, ends] = np.where(better, total, there), np.where(better, own, its)
                    total, own = np.where(better, there, total), np.where(better, its, own)
        last = best[:, lattice.last]
        clear = ~((last[1:] == last[:-1]) & (last[1:] > -np.inf)).any(axis=0)
        clear &= lattice.plain
        width, choices = int((lattice.last - lattice.first).max()), []
        for rank in range(self.n):
            ids, left = np.zeros((len(words), width), "<i4"), np.full(len(words), width)
            rows = np.flatnonzero(clear & (last[rank] > -np.inf))
            places, ranks = lattice.last[rows], np.full(len(rows), rank)
            while len(rows):
                arc, ranks = np.divmod(way[ranks, places], kept)
                left[rows] -= 1
                ids[rows, left[rows]] = piece[arc]
                more = offset[start[arc]] > 0
                rows, places, ranks = rows[more], start[arc][more], ranks[more]
            choices.append((last[rank].tolist(), left.tolist(), ids.tobytes()))
        for row, is_clear in enumerate(clear.tolist()):
            yield [
                (scores[row], data[4 * (row * width + left[row]) : 4 * (row + 1) * width])
                for scores, left, data in choices
                if left[row] < width
            ] if is_clear else None

    def _learn(self, words: set[str]) -> None:
        """Keeps the best segmentations of new words."""
        for some in _ordinary(words):
            for word, found in zip(some, self.best_of_each(some), strict=True):
                if found:
                    self.words[word] = found
        for word in words - self.words.keys():
            (best, ids), *others = self.search(word)
            self.words[word] = best, best - others[0][0] if others else np.inf, np.array(ids, "<i4").tobytes()
        self.cached += sum(map(len, words))

    def _choices(self, words: set[str]) -> dict[str, list[tuple[float, bytes]]]:
        """All segmentations of each word, as (cost, ids)."""
        out = {}
        for some in _ordinary(words):
            out.update((word, found) for word, found in zip(some, self.search_ordinary(some), strict=True) if found)
        for word in words - out.keys():
            out[word] = [(score, np.array(ids, "<i4").tobytes()) for score, ids in self.search(word)]
        return {word: [(found[0][0] - score, ids) for score, ids in found] for word, found in out.items()}

    def segment(self, texts: list[str | None]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The best segmentations of each whole text as (score, ids), best first."""
        if self.cached > _CACHED_CHARACTERS:
            self.words.clear()
            self.cached = 0
        split = [_WORD.findall(self.model.normalize(text or "")) for text in texts]
        self._learn(set().union(*split) - self.words.keys())
        found = [list(map(self.words.__getitem__, words)) for words in split]
        easiest = [self._easiest(entries) for entries in found]
        choices = self._choices({words[at] for words, places in zip(split, easiest, strict=True) for at in places})
        for words, entries, places in zip(split, found, easiest, strict=True):
            yield self._combine(entries, {at: choices[words[at]] for at in places})

    def _easiest(self, entries: list[tuple[float, float, bytes]]) -> list[int]:
        """Where the n - 1 words stand whose second choice costs least: the n best change no others."""
        if self.n == 1:
            return []
        costs = np.array([e[1] for e in entries])
        order = np.argsort(costs, kind="stable") if len(costs) < self.n else np.argpartition(costs, self.n - 2)
        return order[: self.n - 1].tolist()

    def _combine(
        self, entries: list[tuple[float, float, bytes]], choices: dict[int, list[tuple[float, bytes]]]
    ) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a text, given the choices at some of its places."""
        total = sum([e[0] for e in entries])
        parts = [e[2] for e in entries]
        changes: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for at, its in choices.items():
            options = [(cost, k) for k, (cost, _) in enumerate(its)]
            changes = nsmallest(
                self.n, ((cost + more, (*made, (at, k)) if k else made) for cost, made in changes for more, k in options)
            )
        out = []
        for cost, made in changes:
            own = parts.copy() if made else parts
            for at, k in made:
                own[at] = choices[at][k][1]
            out.append((total - cost, np.frombuffer(b"".join(own), "<i4")))
        return out


@lru_cache(maxsize=1)
def _piece_model(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=1)
def _segmenter(model_file: str, n: int) -> Segmenter:
    return Segmenter(model_file, n)


def best_segmentations(documents: DataFrame, model_file: str, n: int = 2) -> DataFrame:
    """Up to ``n`` rows per document: ``doc_id``, ``rank`` (0 is best), ``score`` and ``ids``.

    The best segmentation has the highest sum of piece scores. Models of the unigram kind encode in this
    way; those of the BPE kind apply merges in order, so their own encoding may have a lower sum.

    A null or empty text has one segmentation, without ids. Repeated rows are segmented as often
    as they occur. Other columns are ignored.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model_file, n)
        for batch in batches:
            for at in range(0, len(batch), 200):
                doc_ids, texts = (column.to_pylist() for column in batch.slice(at, 200).columns)
                found = [
                    (doc_id, rank, score, ids)
                    for doc_id, segmentations in zip(doc_ids, segmenter.segment(texts), strict=True)
                    for rank, (score, ids) in enumerate(segmentations)
                ]
                doc_id, rank, score, ids = zip(*found, strict=True)
                ends = np.cumsum([0, *map(len, ids)], dtype="<i4")
                columns = [pa.array(doc_id, pa.int64()), pa.array(rank, pa.int32()), pa.array(score, pa.float64())]
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "rank", "score", "ids"])

    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return found.mapInArrow(segment, "doc_id long, rank int, score double, ids array<int>")


def decode(segmented: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``. Null ids give the empty text."""

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        model, data, ends = _piece_model(model_file), ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        some = [
            pa.array([model.decode(data[a:b].tolist()) for a, b in pairwise(ends[at : at + 201].tolist())], pa.string())
            for at in range(0, len(ids), 200)
        ]
        return pa.concat_arrays(some) if some else pa.array([], pa.string())

    return segmented.drop("text").withColumn("text", text_of("ids"))
