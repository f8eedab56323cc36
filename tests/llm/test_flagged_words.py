"""Tests for learning and filtering on flagged words. The insults in these texts are made-up words."""

import pytest
from pyspark.sql import functions as F

from skyledger.llm.flagged_words import learn_flagged_words
from skyledger.llm.quality_rules import (
    NON_ABUSIVE_POLICY,
    MODERATED_POLICY,
    WELL_FORMED_POLICY,
    apply_policy,
    filter_by_policy,
    passes_policy,
    write_ledger,
)
from skyledger.llm.tables import read_corpus_table
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    make_text,
)

CLEAN_DOCS = [(n, make_text(60, n)) for n in range(100)]
TOXIC_DOCS = [
    (n, f"{make_text(30, n)} Grobnik! {make_text(30, -n - 5000)} (zörk)")
    for n in range(100, 112)
]


def make_labels_df(spark, clean_docs, toxic_docs, *extra_labels):
    rows = [
        *((doc_id, 0) for doc_id, _ in clean_docs),
        *((doc_id, 1) for doc_id, _ in toxic_docs),
        *extra_labels,
    ]
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT").withColumn(
        "text", F.lit("extra")
    )


def test_toxic_near_duplicates_do_not_flag_benign_words(spark):
    near_duplicates = [
        (n, replace_random_words(make_text(200, 777), 3, n)) for n in range(200, 500)
    ]
    docs = make_corpus_df(spark, CLEAN_DOCS + TOXIC_DOCS + near_duplicates)
    labels = make_labels_df(spark, CLEAN_DOCS, TOXIC_DOCS + near_duplicates)
    assert learn_flagged_words(docs, labels) == ["grobnik", "zörk"]


def test_edge_case_rows_and_labels_do_not_affect_flagged_words(spark):
    conflicting_docs = [(n, f"{make_text(60, n)} blarg") for n in range(200, 212)]
    unlabelled_docs = [(n, f"{make_text(60, n)} grobnik") for n in range(300, 350)]
    edge_case_docs = [*make_edge_case_rows(), (None, "blarg")]
    docs = make_corpus_df(
        spark,
        CLEAN_DOCS + TOXIC_DOCS + conflicting_docs + unlabelled_docs + edge_case_docs,
    ).withColumn("toxic", F.lit("extra"))
    labels = make_labels_df(
        spark,
        CLEAN_DOCS + conflicting_docs + edge_case_docs,
        TOXIC_DOCS * 2 + conflicting_docs,
        *((n, None) for n, _ in unlabelled_docs),
    )
    assert learn_flagged_words(docs, labels) == ["grobnik", "zörk"]


@pytest.mark.parametrize(
    ("clean", "toxic"),
    [([], []), (CLEAN_DOCS, []), ([], TOXIC_DOCS)],
    ids=["none", "clean", "toxic"],
)
def test_empty_or_single_class_labels_flag_no_words(spark, clean, toxic):
    assert (
        learn_flagged_words(
            make_corpus_df(spark, clean + toxic), make_labels_df(spark, clean, toxic)
        )
        == []
    )


def test_rule_requires_min_flagged_word_count_and_ratio(spark):
    texts = [
        f"{make_text(60)} zörk",
        f"{make_text(398)} GROBNIK, zörk",
        f"{make_text(399)} grobnik zörk",
    ]
    docs = make_corpus_df(spark, list(enumerate(texts)))
    flagged_words = ["grobnik", "zörk"]
    result_df = apply_policy(write_ledger(docs, flagged_words=flagged_words)).orderBy(
        "doc_id"
    )
    assert [row.reasons for row in result_df.collect()] == ["", "flagged_words", ""]
    assert {
        row.doc_id
        for row in filter_by_policy(docs, flagged_words=flagged_words).collect()
    } == {0, 2}


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, large_dir):
    docs = read_corpus_table(spark, large_dir)
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    ledger = write_ledger(
        docs, flagged_words=learn_flagged_words(docs, labels.filter(~is_held_out))
    )
    by_label = (
        ledger.filter(passes_policy(WELL_FORMED_POLICY))
        .join(labels.filter(is_held_out), "doc_id")
        .groupBy("toxic")
    )
    baseline_pass_rates, moderated_pass_rates = (
        dict(by_label.agg(F.avg(passes_policy(policy).cast("int"))).collect())
        for policy in (NON_ABUSIVE_POLICY, MODERATED_POLICY)
    )
    assert moderated_pass_rates[0] > 0.995
    assert moderated_pass_rates[1] < 0.15 < baseline_pass_rates[1]
