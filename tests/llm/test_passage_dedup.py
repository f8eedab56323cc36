import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import open_passages, passage_join
from skyledger.llm.arrays import chain, mix64, portions
from skyledger.llm.compact_windows import PassageRule, build_compact_windows
from skyledger.llm.passage_dedup import find_passage_matches, remove_repeated_passages
from skyledger.llm.texts import TextBatch
from tests.llm.corpora import (
    sort_rows,
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    words,
)


def extract_passages(text, rule):
    tokens = (text or "").encode().lower().split()
    shingles = [
        tuple(tokens[pos : pos + rule.shingle_words]) for pos in range(len(tokens))
    ]
    return [
        tuple(shingles[pos : pos + rule.span])
        for pos in range(len(tokens) - rule.words + 1)
    ]


def jaccard(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def brute_force_duplicate_words(rows, rule):
    """Return word positions per document for exact duplicate passages and for those meeting the Jaccard threshold."""
    passage_ids = {}
    inverted_index = defaultdict(list)
    exact = defaultdict(set)
    similar = defaultdict(set)
    set_sizes = []
    for doc_id, text in sorted(rows):
        doc_passages = extract_passages(text, rule)
        for pos, passage in enumerate(doc_passages):
            shingle_set = set(passage)
            overlaps = Counter(
                candidate
                for shingle in shingle_set
                for candidate in inverted_index[shingle]
            )
            if any(
                n / (len(shingle_set) + set_sizes[candidate] - n) >= rule.threshold
                for candidate, n in overlaps.items()
            ):
                similar[doc_id].update(range(pos, pos + rule.words))
            if passage in passage_ids:
                exact[doc_id].update(range(pos, pos + rule.words))
        for passage in set(doc_passages) - passage_ids.keys():
            passage_ids[passage] = len(set_sizes)
            set_sizes.append(len(set(passage)))
            for shingle in set(passage):
                inverted_index[shingle].append(passage_ids[passage])
    return exact, similar


def get_removed_word_positions(row):
    return {pos for start, end in row.spans for pos in range(start, end)}


def test_compact_windows_cover_each_passage_minhash_exactly_once():
    rng, span = np.random.default_rng(0), 8
    doc_specs = [(10**9, 900), (3, 200), (1, 99), (9, 7), (9, 8)]
    doc_hashes = [
        mix64(rng.integers(cardinality, size=size)) for cardinality, size in doc_specs
    ]
    windows = build_compact_windows(
        np.concatenate(doc_hashes),
        np.array([len(hashes) for hashes in doc_hashes]),
        span,
        2,
    )
    actual = [
        (doc_idx, pos, value)
        for value, doc_idx, _, start, end in zip(*windows)
        for pos in range(start, end)
    ]
    expected = [
        (doc_idx, pos, chain(np.array([hash_seed]), hashes[pos : pos + span]).min())
        for doc_idx, hashes in enumerate(doc_hashes)
        for hash_seed in (1, 2)
        for pos in range(len(hashes) - span + 1)
    ]
    assert sorted(actual) == sorted(expected)
    assert len(windows.value) < 0.3 * len(expected)


def test_removes_all_exact_duplicates_in_boilerplate_texts(spark, any_route):
    rng = random.Random(0)
    rule = PassageRule(words=12, shingle_words=2)
    lines = [make_text(rng.randint(2, 7), seed) for seed in range(14)]
    rows = [(n, " ".join(rng.choices(lines, k=8))) for n in range(100, 190)]
    rows += [
        (n, f"{make_text(12, 50 + n)} {line} {make_text(12, 70 + n)}")
        for n, line in enumerate(lines)
    ]
    exact, similar = brute_force_duplicate_words(rows, rule)
    for row in remove_repeated_passages(make_corpus_df(spark, rows), rule).collect():
        assert (
            exact[row.doc_id] <= get_removed_word_positions(row) <= similar[row.doc_id]
        )


def test_finds_near_duplicates_and_reports_correct_similarity(spark):
    rule, rows = PassageRule(), []
    for n in range(40):
        passage = words(70, n)
        edited = (
            passage[:35] + [[], ["new", passage[35]], ["new"]][n % 3] + passage[36:]
        )
        rows += [
            (n, " ".join(words(20, 100 + n) + passage)),
            (50 + n, " ".join(edited + words(30, 200 + n))),
        ]
        rows += [(100 + n, replace_random_words(" ".join(passage), 12, n))]
    exact, similar = brute_force_duplicate_words(rows, rule)
    assert not exact

    passages = {doc_id: extract_passages(text, rule) for doc_id, text in rows}
    actual = defaultdict(set)
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        min_similarity,
    ) in find_passage_matches(make_corpus_df(spark, rows)).collect():
        pairs = zip(
            passages[doc_id][start : end - rule.words + 1],
            passages[source_id][source_start:],
        )
        assert min(jaccard(*pair) for pair in pairs) == min_similarity >= rule.threshold
        actual[doc_id].update(range(start, end))
    assert actual.keys() == similar.keys()
    assert sum(map(len, actual.values())) >= 0.99 * sum(map(len, similar.values()))


def test_revision_matches_previous_revision(spark):
    rows = []
    for n in range(30):
        first = words(50, n)
        second = [*first[:15], "new", *first[16:]]
        third = [*second[:35], "newer", *second[36:]]
        rows += [
            (3 * n + revision, " ".join(tokens))
            for revision, tokens in enumerate([first, second, third])
        ]
    expected = [
        (doc_id, 50, [doc_id - 1]) if doc_id % 3 else (doc_id, 0, [])
        for doc_id, _ in rows
    ]
    result_df = remove_repeated_passages(make_corpus_df(spark, rows)).select(
        "doc_id", "n_removed", "source_ids"
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "rule, share",
    [(PassageRule(), None), (PassageRule(words=20, shingle_words=2), 5)],
    ids=["whole", "tiled"],
)
def test_minhash_collisions_with_earlier_passages_do_not_mask_duplicates(
    spark, monkeypatch, rule, share
):
    if share:
        monkeypatch.setattr("skyledger.llm.open_passages.STRETCHES_PER_SHARE", share)
    # Synthetic data: a revision chain, a cluster of near-duplicates, and texts built from shared lines.
    rng, texts = random.Random(1), [make_text(90, 1)]
    for seed in range(20):
        texts.append(replace_random_words(texts[-1], 1, seed))
    texts += [
        replace_random_words(make_text(80, 2), seed % 3, seed) for seed in range(25)
    ]
    lines = [make_text(rng.randint(6, 16), 10 + seed) for seed in range(5)]
    texts += [" ".join(rng.choices(lines, k=7)) for _ in range(25)]
    rows = list(enumerate(rng.sample(texts, len(texts))))

    passages = {doc_id: extract_passages(text, rule) for doc_id, text in rows}
    min_hashes = defaultdict(set)
    shingles = TextBatch.of(pa.array([text for _, text in rows])).shingles(
        rule.shingle_words
    )
    for value, doc_idx, _, start, end in zip(
        *build_compact_windows(*shingles, rule.span, rule.hashes)
    ):
        for pos in range(start, end):
            min_hashes[int(doc_idx), pos].add(int(value))
    shingle_sets = {
        (doc_id, pos): set(passages[doc_id][pos]) for doc_id, pos in sorted(min_hashes)
    }
    similar, minhash_matches = set(), set()
    for (left_key, left), (right_key, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            left_key[0] < right_key[0]
            and overlap / (len(left) + len(right) - overlap) >= rule.threshold
        ):
            similar.add(right_key)
            if len(min_hashes[right_key] & min_hashes[left_key]) >= rule.votes:
                minhash_matches.add(right_key)

    actual = set()
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        min_similarity,
    ) in find_passage_matches(make_corpus_df(spark, rows), rule).collect():
        pairs = zip(
            passages[doc_id][start : end - rule.words + 1],
            passages[source_id][source_start:],
        )
        assert (
            source_id < doc_id
            and min(jaccard(*pair) for pair in pairs) == min_similarity
        )
        actual.update((doc_id, pos) for pos in range(start, end - rule.words + 1))
    assert len(actual) >= 0.998 * len(similar)
    assert minhash_matches <= actual <= similar


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    passage = make_text(60, 1)
    suffix = " ".join(words(30_000, 999)[-50:])
    invalid_id_rows = [(None, passage), (7, passage), (7, f"{passage} more")]
    duplicate_rows = [(n, f"{passage}\n") for n in range(10, 200)]
    later_rows = [
        (2000, suffix),
        (2000, suffix),
        (2001, "ab " * 70),
        (2002, " ".join(words(60, 1)[:49])),
    ]
    result_df = remove_repeated_passages(
        make_corpus_df(
            spark,
            [*invalid_id_rows, *duplicate_rows, *make_edge_case_rows(), *later_rows],
        )
    )
    expected = [
        (doc_id, text or "", 0, [])
        for doc_id, text in [
            *invalid_id_rows,
            duplicate_rows[0],
            *make_edge_case_rows(),
            later_rows[-1],
        ]
    ]
    expected += [(doc_id, "", 60, [10]) for doc_id, _ in duplicate_rows[1:]]
    expected += [(2000, "", 50, [1007]), (2000, "", 50, [1007]), (2001, "", 70, [1004])]
    assert sort_rows(
        result_df.select("doc_id", "text", "n_removed", "source_ids").collect()
    ) == sort_rows(expected)


def make_texts_with_shared_line(count):
    """Generate texts sharing a line too short to count as a duplicate, plus some revisions and two repetitive texts."""
    line = make_text(43, 1)
    texts = [
        f"{make_text(7, 1000 + n)} {line} {make_text(7, 5000 + n)}"
        for n in range(count)
    ]
    texts += [
        f"{make_text(7, 9000 + n)} {line} {make_text(1, 5000 + n)} {make_text(6, 13_000 + n)}"
        for n in range(count)
    ]
    texts += [
        replace_random_words(text, 1, seed)
        for seed, text in enumerate(texts[count - 20 : count])
    ]
    return [*texts, "ab cd " * 30, "ab cd " * 30]


def self_join_in_single_tile(texts, rule):
    """Run the passage join with every text as both a source and an unresolved segment."""
    shingles, counts = TextBatch.of(pa.array(np.repeat(texts, 2))).shingles(
        rule.shingle_words
    )
    doc_order, is_unresolved = np.divmod(np.arange(len(counts)), 2)
    segments = passage_join.Segments(
        shingles, counts, np.zeros_like(doc_order), doc_order, is_unresolved == 1
    )
    return [column.tolist() for column in passage_join.join_passages(segments, rule)]


def test_shared_line_does_not_cause_quadratic_comparisons(monkeypatch):
    pair_counts = Counter()

    def portions_spy(sizes, limit):
        pair_counts[count] += sizes.sum()
        return portions(sizes, limit)

    monkeypatch.setattr(passage_join, "portions", portions_spy)
    for count in (100, 400):
        self_join_in_single_tile(make_texts_with_shared_line(count), PassageRule())
    assert 0 < pair_counts[400] < 6 * pair_counts[100]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_filter_does_not_change_matched_sources(monkeypatch, threshold):
    # Synthetic data: a few lines repeat within each text, so shingle set sizes vary widely.
    rng = random.Random(2)
    rule = PassageRule(words=20, shingle_words=2, threshold=threshold)
    lines = [make_text(rng.randint(2, 12), seed) for seed in range(6)]
    texts = [
        replace_random_words(" ".join(rng.choices(lines, k=12)), seed % 3, seed)
        for seed in range(60)
    ]
    monkeypatch.setattr(passage_join, "MANY_POSTINGS", np.inf)
    unfiltered_matches = self_join_in_single_tile(texts, rule)
    monkeypatch.setattr(passage_join, "MANY_POSTINGS", 0)
    assert unfiltered_matches[0]
    assert self_join_in_single_tile(texts, rule) == unfiltered_matches


def test_each_tile_slot_gets_its_own_partition(spark, monkeypatch, capsys):
    monkeypatch.setattr(open_passages, "STRETCHES_PER_SHARE", 100)
    columns = [
        "id DIV 2 AS leader",
        "id % 2 = 0 AS is_open",
        "binary('') AS text",
        "id AS place",
        "0L AS first",
    ]
    tiled_df = open_passages._assign_tiles(spark.range(3000).selectExpr(*columns))
    assert sorted(
        tiled_df.select("slot", F.spark_partition_id()).distinct().collect()
    ) == [(n, n) for n in range(30)]
    tiled_df.groupBy("slot").applyInArrow(
        lambda table: table, tiled_df.schema
    ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_edge_case_rows_in_skewed_group_do_not_affect_other_rows(spark):
    rows = list(enumerate(make_texts_with_shared_line(40), 10))
    edge_case_rows = [
        (None, rows[0][1]),
        (1, rows[0][1]),
        (1, rows[1][1]),
        (2, None),
        (3, ""),
    ]
    _, similar = brute_force_duplicate_words(rows, PassageRule())
    all_rows = [*edge_case_rows, *rows, rows[-3]]
    actual = remove_repeated_passages(make_corpus_df(spark, all_rows)).collect()
    expected = [(doc_id, sorted(similar[doc_id])) for doc_id, _ in all_rows]
    assert sort_rows(
        (row.doc_id, sorted(get_removed_word_positions(row))) for row in actual
    ) == sort_rows(expected)
