"""Tokenizing, packing, token files and piece segmentation: exact round trips."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseload.llm import packing
from caseload.llm.best_fit import best_fit, pack_whole
from caseload.llm.packing import pack
from caseload.llm.segmentation import Segmenter, best_segmentations, decode, default_piece_model
from caseload.llm.token_files import read_token_files, write_token_files
from caseload.llm.tokens import TextEncoder

TEXTS = [
    "a  b   c\n\n d\n\n\ne \t x",
    "it's 'tis o'clock\x1c!\x1c x",
    "ﬁ ①² x³ 3rd\r\n\r\n  y  ",
    "word,(x) \nWord. 'Quoted' don't.\nIt",
    "東京 test、x　y é 🙂 a🙂b ",
    " ",
    "",
]


def _ids(tokenizer_file, text):
    return Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids


def test_chunks_give_the_ids_of_the_whole_text(tokenizer_file):
    encoder = TextEncoder(tokenizer_file)
    found = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode([*TEXTS, None])]
    assert found == [_ids(tokenizer_file, text) for text in [*TEXTS, None]]


def test_packed_pieces_hold_every_id_once(spark, table, tokenizer_file, odd_rows, prose):
    rows = odd_rows + [(100 + i, prose(i, 20 + 37 * i)) for i in range(40)]
    pieces = pack(table(rows), tokenizer_file, window=256).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        by_document[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, len(ids)))
    for doc_id, text in {r[:2] for r in rows}:
        expected = [*_ids(tokenizer_file, text), 1]
        copies = sum(r[:2] == (doc_id, text) for r in rows)
        assert sum(len(ids) for _, ids, _ in by_document[doc_id]) == copies * len(expected)
        assert all(expected[s : s + len(ids)] == ids and n == len(expected) for s, ids, n in by_document[doc_id])
    for found in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(found)))
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(sum(n for _, n in found) < 256 for found in by_sequence.values()) == 1
    assert pack(table([]), tokenizer_file).count() == 0


def test_documents_that_fill_whole_windows_need_no_others(table, tokenizer_file):
    text = " tide" * 63
    assert len(_ids(tokenizer_file, text)) == 63
    pieces = pack(table([(1, text), (2, text)]), tokenizer_file, window=64).collect()
    assert sorted((p.doc_id, p.start, len(p.ids) // 4, p.offset) for p in pieces) == [(1, 0, 64, 0), (2, 0, 64, 0)]
    assert len({p.sequence_id for p in pieces}) == 2
    assert list(packing.fill_windows([], 64, packing.Terms(2, 64.0, np.ones(8)))) == []


def test_each_part_counts_once_for_a_token_id(spark, tokenizer_file):
    parts = [[5, 9, 5, 5], [9], [9, 7], [9, 1]]
    rows = [(bytearray(np.array(ids, TextEncoder(tokenizer_file).dtype).tobytes()),) for ids in parts]
    terms = packing.corpus_terms(spark.createDataFrame(rows, "ids binary"), tokenizer_file, 1)
    assert (terms.parts, terms.mean_length) == (4, 2.25)
    assert terms.idf[[5, 7, 1]].tolist() == [np.log(3.5 / 1.5)] * 3 and terms.idf[9] == 0
    vectors = terms.vectors([np.array(ids, "<u2") for ids in parts])
    assert vectors.any(axis=1).tolist() == [True, False, True, True]


def test_related_documents_share_a_window(table, tokenizer_file):
    topics = ["harbour tide anchor sailor mast", "violin sonata quartet cello tempo", "glacier moraine crevasse serac icefall"]
    rows = [(i, " ".join([topics[i % 3]] * 8)) for i in range(12)]
    length = len(_ids(tokenizer_file, rows[0][1])) + 1
    pieces = pack(table(rows), tokenizer_file, window=2 * length + 4).collect()
    first = min(p.sequence_id for p in pieces)
    assert {p.doc_id % 3 for p in sorted(pieces, key=lambda p: p.offset) if p.sequence_id == first and p.offset < length + 1} == {0}


def test_related_documents_of_a_large_table_share_a_window(table, tokenizer_file, prose, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PARTS", 20)
    rows = [(i, " ".join([prose(i % 40, 8)] * 8)) for i in range(240)]
    window = 2 * max(len(_ids(tokenizer_file, text)) for _, text in rows)
    topics = defaultdict(set)
    pieces = pack(table(rows), tokenizer_file, window=window).collect()
    for p in pieces:
        topics[p.sequence_id].add(p.doc_id % 40)
    assert len({p.sequence_id >> 32 for p in pieces}) > 5
    assert sum(map(len, topics.values())) < 1.8 * len(topics)


def test_token_files_round_trip_in_order(spark, table, tokenizer_file, odd_rows, scratch):
    write_token_files(table(odd_rows), f"{scratch}/ids", tokenizer_file)
    found = sorted(read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    expected = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [r[0] for r in expected]
    assert [r.ids for r in found] == [[*_ids(tokenizer_file, text), 2] for _, text in expected]
    assert [r.start for r in found] == [0, *itertools.accumulate(r.n_tokens for r in found[:-1])]
    assert [r.doc_id for r in read_token_files(spark, f"{scratch}/ids").where("doc_id = 6").collect()] == [6]
    write_token_files(table([]), f"{scratch}/none", tokenizer_file)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("word", ["▁the", "▁under,", "▁▁x", "東a"])
def test_search_finds_the_best_segmentations(word):
    segmenter = Segmenter(default_piece_model(), 4)
    everything = []
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        places = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(word)]
        parts = [word[a:b] for a, b in itertools.pairwise(places)]
        if all(p in segmenter.pieces or len(p) == 1 for p in parts):
            everything.append(sum(segmenter.pieces.get(p, (0, segmenter.worst))[1] for p in parts))
    assert [s for s, _ in segmenter.search(word)] == sorted(everything, reverse=True)[:4]


def test_words_searched_together_have_the_segmentations_of_each(prose):
    segmenter = Segmenter(default_piece_model(), 3)
    words = ["▁the", "▁under,", "▁▁x", "𓀀a", "\0"] + ["▁" + w for w in prose(3, 400).split()]
    found = list(segmenter.search_ordinary(words))
    assert found[3:5] == [None] * 2 and sum(f is not None for f in found) > 300
    for word, some in zip(words, found, strict=True):
        expected = [(score, np.array(ids, "<i4").tobytes()) for score, ids in segmenter.search(word)]
        assert some in (None, expected)


def test_best_of_each_word_comes_with_the_cost_of_its_second_choice(prose):
    segmenter = Segmenter(default_piece_model(), 2)
    words = ["▁the", "▁under,", "▁▁x", "𓀀a", "\0", "x"] + ["▁" + w for w in prose(3, 400).split()]
    found = list(segmenter.best_of_each(words))
    assert None not in found[3:5] and sum(f is not None for f in found) > 300
    for word, some in zip(words, found, strict=True):
        (best, ids), *others = segmenter.search(word)
        cost = best - others[0][0] if others else np.inf
        assert some == ((best, cost, np.array(ids, "<i4").tobytes()) if cost else None)


def test_segmentations_decode_to_the_text(table, odd_rows):
    rows = [r for r in odd_rows if r[0] != 4] + [(10, "The tide under the old harbour.")]
    found = decode(best_segmentations(table(rows), default_piece_model(), 3), default_piece_model()).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, text or "") for i, text in rows}
    scores = [r.score for r in sorted(found, key=lambda r: r["rank"]) if r.doc_id == 10]
    assert len(scores) == 3 and scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity_and_leaves_no_room_for_another_piece(rule):
    lengths = np.sort(np.random.default_rng(3).integers(1, 200, 400))[::-1]
    capacities = (256, 4, 30_000)
    bins = best_fit(lengths, capacities, rule=rule)
    used = np.stack([np.bincount(bins, lengths), np.bincount(bins), np.bincount(bins, lengths**2)])
    alone = used[1] == 1
    assert (used[:, ~alone] <= np.array(capacities)[:, None]).all()
    # A sequence opened later holds no piece that an earlier one could still have taken.
    last = [(lengths[bins == b][0], b) for b in range(bins.max() + 1)]
    for length, b in last:
        room = (used[0, :b] + length <= 256) & (used[1, :b] < 4) & (used[2, :b] + length**2 <= 30_000)
        assert not room.any()


def test_whole_documents_fill_few_sequences(table, tokenizer_file, odd_rows, prose):
    big = 1 << 60
    rows = odd_rows + [(big + i, prose(i, 5 + 11 * i)) for i in range(60)]
    pieces = pack_whole(table(rows), tokenizer_file, window=256).collect()
    assert Counter(p.doc_id for p in pieces if p.piece == 0) == Counter(r[0] for r in rows)
    expected, sequences = {i: [*_ids(tokenizer_file, text), 2] for i, text in dict(rows).items()}, defaultdict(list)
    for p in pieces:
        ids = expected[p.doc_id]
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length]
        assert p.start == (0 if p.piece == 0 else (len(ids) - 1) % 256 + 1 + 256 * (p.piece - 1))
        assert p.ids_crc32 == zlib.crc32(p.ids)
        sequences[p.sequence_id].append((p.offset, p.length))
    for found in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(found)))
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(p.length for p in pieces)
    assert len(sequences) <= 1.05 * total / 256 + 1
    assert pack_whole(table([]), tokenizer_file).count() == 0
