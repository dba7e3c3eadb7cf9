"""De-duplication, quality rules, classifiers and personal data on small tables with odd rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.llm import similarity_join
from caseload.llm.exact_dedup import DigestIndex, text_digest
from caseload.llm.line_frequency import apply_line_frequency
from caseload.llm.line_templates import drop_template_lines
from caseload.llm.packing import pack
from caseload.llm.personal_data import find_personal_data, known_spans, redact_personal_data
from caseload.llm.quality import _KINDS, text_statistics
from caseload.llm.queries import exact_duplicates
from caseload.llm.segmentation import best_segmentations, default_piece_model
from caseload.llm.similarity_join import near_duplicates
from caseload.llm.toxicity import fit_toxicity, maximal_segments


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _classes(rows, n=5, percent=80):
    """``doc_id``, number of shingles and smallest linked ``doc_id``, by comparing all pairs."""
    sets = [(i, _shingles(text, n)) for i, text in rows]
    links = [(i, j) for i, a in sets for j, b in sets if a and b and 100 * len(a & b) >= percent * len(a | b)]
    least, before = {i: i for i, _ in rows}, None
    while least != before:
        before = dict(least)
        for i, j in links:
            least[i] = min(least[i], least[j])
    return {(i, len(s), least[i]) for i, s in sets}


def test_near_duplicates_equal_a_brute_force_join(table, prose, odd_rows):
    rows = [r for r in odd_rows if r[0] is not None]
    for seed in range(6):
        words = prose(50 + seed, 150).split(" ")
        for copy in range(5):
            changed = [f"new{copy}" if copy and i % (140 - 25 * copy) == 9 else w for i, w in enumerate(words)]
            rows.append((100 + 10 * seed + copy, " ".join(changed)))
    found = near_duplicates(table(rows)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == _classes(rows)


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (4, 85)])
def test_near_duplicates_finds_every_link_of_a_large_cluster(table, prose, n, percent):
    """Copies with few and many edits, some of them shared, so that similarities lie around the limit."""
    draw = random.Random(3)
    words = prose(70, 120).split()
    rows = []
    for doc_id in range(260):
        copy = list(words)
        for _ in range(draw.randint(0, 7)):
            copy[draw.randrange(0, 120, draw.choice([1, 15]))] = f"new{draw.choice([0, doc_id])}"
        text = " ".join(copy[draw.choice([0, 0, 5]) : draw.choice([120, 120, 100])])
        rows.append((doc_id, text.upper() if doc_id % 7 == 0 else text))
    draw.shuffle(rows)
    expected = _classes(rows, n, percent)
    assert len({component for *_, component in expected}) > 10
    found = near_duplicates(table(rows), n, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == expected
    repeated = near_duplicates(table(rows * 3), n, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in repeated} == expected


def test_near_duplicates_keeps_only_shingles_that_different_texts_share(spark, table, prose, scratch, monkeypatch):
    monkeypatch.setattr(similarity_join, "fresh_folder", lambda *_: f"{scratch}/tables")
    words = prose(80, 120).split()
    rows = [(i, " ".join([*words[:60], f"new{i}", *words[60:]])) for i in range(3)]
    rows += [(10, prose(81, 90)), (11, prose(81, 90)), (None, prose(81, 90)), (12, None)]
    found = {(r.doc_id, r.component_id) for r in near_duplicates(table(rows)).collect()}
    assert found == {(0, 0), (1, 0), (2, 0), (10, 10), (11, 10), (None, 10), (12, 12)}
    groups = spark.read.parquet(f"{scratch}/tables/postings").groupBy("token").agg(F.count_distinct("group").alias("groups")).collect()
    assert groups and all(r.groups > 1 for r in groups)


def test_digest_index_keeps_earlier_texts(spark, table, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    for rows in ([(5, "Same Ä"), (4, "same Ä"), (3, None)], [(9, "SAME Ä"), (8, "same ä"), (7, "")]):
        batch = table(rows).select("doc_id", text_digest().alias("digest"))
        index.add(batch)
        index.add(batch)
    assert sorted(r.doc_id for r in index.read().collect()) == [3, 5, 8]


def test_rows_without_id_stay_where_only_they_have_a_text(spark, table, scratch):
    rows = [(1, "a"), (9, "A"), (None, "a"), (None, "only here")]
    table(rows).write.parquet(f"{scratch}/documents.parquet")
    found = exact_duplicates(spark, scratch).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 9, False), (1, 9, False), (9, 9, True)]


def test_boilerplate_pages_are_rejected_but_for_the_first(table, prose, odd_rows):
    notice = prose(1, 60)
    rows = [*odd_rows, *((100 + i, f"{notice}\npage{i} visits{i}") for i in range(5)), (200, prose(2, 80))]
    found = {r.doc_id: r for r in apply_line_frequency(table(rows), max_documents=3).collect()}
    assert [found[100 + i].kept for i in range(5)] == [True, False, False, False, False]
    assert found[200].kept and not found[1].kept and found[1].n_words == 0


def test_lines_count_in_documents_that_fail_and_with_space_around_them(table, prose):
    notice = prose(1, 60).replace("\n", " ")
    stub = " ".join(notice.split()[:20])
    rows = [(i, f"{stub}\nstub{i}") for i in range(3)]
    rows += [(10 + i, f"{space}{stub}\r\n{prose(20 + i, 35)}") for i, space in enumerate(["", "  ", "\t"])]
    found = {r.doc_id: r for r in apply_line_frequency(table(rows), max_documents=5).collect()}
    assert [found[10 + i].removed_words for i in range(3)] == [0, 20, 20]
    assert [found[i].removed_words for i in range(3)] == [0, 0, 0]


def test_lines_of_a_template_are_dropped_but_for_the_first(table, prose, odd_rows):
    rows = [*odd_rows, *((100 + i, f"{prose(i, 12)}\nPage {i} of the town archive") for i in range(6))]
    found = {r.doc_id: r for r in drop_template_lines(table(rows), min_documents=5).collect()}
    assert [found[100 + i].dropped_lines for i in range(6)] == [0, 1, 1, 1, 1, 1]
    assert found[103].text == prose(3, 12) and found[1].text is None and found[103].row == 7


def test_long_lines_are_dropped_from_the_second_document_on(table, prose):
    passage, short = prose(1, 60).replace("\n", " "), prose(2, 8)
    rows = [(i, f"{prose(10 + i, 12)}\n{passage}\n{short}") for i in range(3)]
    found = {r.doc_id: r for r in drop_template_lines(table(rows)).collect()}
    assert [found[i].dropped_lines for i in range(3)] == [0, 1, 1]
    assert found[2].text == f"{prose(12, 12)}\n{short}"


def test_templates_of_many_variable_fields_and_short_lines_are_dropped(table, prose):
    # Made-up log lines.
    log = "2024-01-01 12:00:{0} INFO request {0} served in {0} ms\nRead more\n{0} {0}"
    rows = [(i, f"{prose(i, 12)}\n{log.format(10 + i)}") for i in range(25)]
    found = {r.doc_id: r for r in drop_template_lines(table(rows)).collect()}
    assert [found[i].dropped_lines for i in range(25)] == [0] + [2] * 24
    assert found[7].text == f"{prose(7, 12)}\n17 17"


def test_contexts_reveal_numbers_of_other_forms(table, odd_rows):
    # Made-up numbers.
    rows = [*odd_rows, *((100 + i, f"please call me at +1 (555) 010-{1000 + i} today") for i in range(8))]
    rows += [(200, "please call me at 555 010 7788 today"), (201, "the lot held 555 010 7788 screws")]
    found = {r.doc_id: r for r in find_personal_data(table(rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[200].added] == [("phone", 18, 30)]
    assert not found[201].added and not found[1].known
    texts = {r.doc_id: r.text for r in redact_personal_data(table(rows)).collect()}
    assert texts[200] == texts[100] == "please call me at <PHONE> today" and texts[1] is None


def test_usual_forms_of_personal_data():
    # Made-up data.
    text = "a.b@x.example 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111 1111 1111 1112x +1 (555) 010-1234"
    assert [kind for kind, _, _ in known_spans(text)][:2] == ["email", "ip"]
    assert known_spans("9" * 100_000) == known_spans("") == []


def test_the_worst_block_may_be_the_end_of_a_text(prose):
    good = prose(1, 64)
    shouted = len(_KINDS) + 1 + 4
    assert text_statistics(f"{good} {'JUNK ' * 32}")[shouted] > text_statistics(good)[shouted]


def test_unrelated_texts_with_blank_lines_are_all_learned_from(spark, table, prose):
    rows = [(i, f"{prose(i, 9)}.\n\n") for i in range(50)]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(50)], "doc_id long, label int")
    assert fit_toxicity(table(rows), labels).share == 0.8


def test_maximal_segments():
    assert maximal_segments(np.array([0, 1, 9]), np.array([2.0, 1.0, 2.0]), -0.5) == [(0, 1, 3.0), (9, 9, 2.0)]
    assert maximal_segments(np.array([3, 5]), np.array([2.0, 2.0]), -0.5) == [(3, 5, 3.5)]


def test_maximal_segments_equal_an_exhaustive_search():
    """A segment is maximal if it sums to more than each of its parts and none that contains it does."""
    draw = random.Random(4)
    for _ in range(300):
        scores = [draw.choice([-0.5, -0.5, -0.5, 0.25, 1.0, 2.5]) for _ in range(draw.randint(1, 14))]
        sums = [0.0, *itertools.accumulate(scores)]

        def alone(a, b):
            """Whether every proper beginning and end of scores a to b sums to more than 0."""
            return all(sums[a] < sums[k] < sums[b] for k in range(a + 1, b)) and sums[b] > sums[a]

        good = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1) if alone(a, b)]
        expected = [(a, b - 1, sums[b] - sums[a]) for a, b in good if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in good)]
        places = [i for i, s in enumerate(scores) if s > 0]
        assert maximal_segments(np.array(places, int), np.array([scores[i] for i in places]), -0.5) == expected
    assert len(maximal_segments(np.arange(0, 2_000_000, 10), np.ones(200_000), -0.5)) == 200_000


def test_ids_beyond_the_range_of_floats_stay_exact(table, prose, tokenizer_file):
    big = (1 << 60) + 1
    rows = [(big, prose(1, 30)), (big + 1, prose(2, 30)), (None, prose(3, 30))]
    expected = {big, big + 1, None}
    assert {r.doc_id for r in near_duplicates(table(rows)).collect()} == expected
    assert {r.component_id for r in near_duplicates(table(rows)).collect()} == expected
    assert {r.doc_id for r in find_personal_data(table(rows)).collect()} == expected
    assert {r.doc_id for r in pack(table(rows), tokenizer_file).collect()} == expected
    assert {r.doc_id for r in best_segmentations(table(rows), default_piece_model()).collect()} == expected


def test_columns_with_the_names_of_intermediate_results_stay(table, prose):
    # A made-up address.
    rows = table([(i, f"{prose(i, 12)}\nPage {i} of the town archive\na.b@x.example") for i in range(6)])
    rows = rows.withColumns({c: F.lit(c) for c in ("_row", "_dropped", "_added", "added", "dropped_at")})
    for result in (drop_template_lines(rows, min_documents=5), redact_personal_data(rows)):
        for found in result.collect():
            assert all(found[c] == c for c in ("_row", "_dropped", "_added", "added", "dropped_at")) and found.row == 7
    assert {r.dropped_lines for r in drop_template_lines(rows.withColumn("dropped_lines", F.lit("x")), 5).collect()} == {0, 2}


def test_empty_tables_give_empty_results(spark, table):
    empty = table([])
    for operator in (near_duplicates, find_personal_data, redact_personal_data, drop_template_lines, apply_line_frequency):
        assert operator(empty).count() == 0
