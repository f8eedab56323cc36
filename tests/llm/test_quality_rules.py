import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.llm.quality_rules import (
    NON_ABUSIVE_POLICY,
    MINIMAL_POLICY,
    RULES,
    WELL_FORMED_POLICY,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    passes_policy,
    write_ledger,
)
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.text_measures import compute_text_metrics
from skyledger.llm.texts import TextBatch
from tests.llm.corpora import (
    sort_rows,
    make_corpus_df,
    make_edge_case_rows,
    make_text,
    words,
)

# Synthetic texts, some deliberately low-quality or abusive, paired with their expected rejection reasons.
CASES = [
    (make_text(50), ""),
    (make_text(49), "too_short"),
    (" ".join(words(25, 1) * 2 + words(50, 2)), ""),
    (" ".join(words(25, 1) * 2 + words(49, 2)), "repeated_phrases"),
    (make_text(60).upper(), "shouting"),
    ("# ".join(words(60)), "many_symbols"),
    ("\n".join(f"- {make_text(9, seed)}" for seed in range(8)), "bullet_list"),
    ("\n".join(f"{make_text(9, seed)}…" for seed in range(8)), "cut_lines"),
    (f"{make_text(60)} take out the trash", ""),
    (f"{make_text(60)} you STUPID idiot!", "abusive"),
]


def compute_reference_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_letter_words": sum(
            bool(re.search("[A-Za-z]|[^\x00-\x7f]", word)) for word in tokens
        ),
        "n_top_word": max(Counter(tokens).values(), default=0),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + n
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def test_text_metrics_match_reference_counts():
    rng = random.Random(0)
    fragments = [
        "a ",
        "a",
        "b ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "é😀 ",
        "#",
        "\u00a0",
        "\x00",
        "abcdefghijklmnopq ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    for text, metrics in zip(
        texts, compute_text_metrics(TextBatch.of(pa.array(texts)), ()).to_pylist()
    ):
        assert compute_reference_counts(text).items() <= metrics.items(), text


def test_persisted_ledger_supports_all_policies_and_ablations(spark, folder):
    write_ledger(
        make_corpus_df(spark, [(n, text) for n, (text, _) in enumerate(CASES)]), folder
    )
    ledger_df = spark.read.parquet(folder)
    results = apply_policy(ledger_df, NON_ABUSIVE_POLICY).orderBy("doc_id").collect()
    assert [(row.reasons, row.kept) for row in results] == [
        (reasons, not reasons) for _, reasons in CASES
    ]
    assert [
        ledger_df.filter(passes_policy(policy)).count()
        for policy in (MINIMAL_POLICY, WELL_FORMED_POLICY, NON_ABUSIVE_POLICY)
    ] == [8, 4, 3]

    ablations = {
        row.rule: row
        for row in compute_rule_ablations(ledger_df, WELL_FORMED_POLICY).collect()
    }
    for rule in RULES:
        active_rules = set(WELL_FORMED_POLICY.rules) ^ {rule}
        passing_rows = [
            row
            for row in results
            if not any(
                row.failed_rules >> active_rule.bit & 1 for active_rule in active_rules
            )
        ]
        assert ablations[rule.name].docs_kept_if_switched == len(passing_rows)
        assert ablations[rule.name].words_kept_if_switched == sum(
            row.n_words for row in passing_rows
        )


def test_apply_policy_raises_when_ledger_is_missing_a_rule(spark):
    ledger_df = write_ledger(
        make_corpus_df(spark, [(1, "text")]), rules=MINIMAL_POLICY.rules
    )
    with pytest.raises(PySparkException, match="lacks a rule of policy version 3"):
        apply_policy(ledger_df, NON_ABUSIVE_POLICY).collect()


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, make_text(70))]
    docs_df = make_corpus_df(spark, rows)
    actual = (
        write_ledger(docs_df).select("doc_id", *compute_reference_counts("")).collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_reference_counts(text or "").values())
        for doc_id, text in rows
    )
    assert filter_by_policy(docs_df).columns == docs_df.columns
    assert sort_rows(
        filter_by_policy(docs_df).select("doc_id", "text").collect()
    ) == sort_rows(rows[-4:])


def test_policy_results_agree_with_labels(spark, medium_dir):
    ledger_df = write_ledger(read_corpus_table(spark, medium_dir)).filter(
        "n_words >= 50"
    )
    labelled_df = apply_policy(ledger_df).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy(F.expr("quality = 1 AND toxic = 0"))
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[True] > 0.98
    assert pass_rates[False] < 0.15
