import random
import re

from skyledger.llm.decontamination import measure_contamination, drop_contaminated
from skyledger.llm.postings import PositionalIndex
from tests.llm.corpora import (
    sort_rows,
    make_corpus_df,
    make_edge_case_rows,
    make_text,
    words,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(tokens)):
            if tuple(tokens[i : i + ngram_size]) in ngrams:
                hit_positions |= set(range(i, i + ngram_size))
                item_ids |= {item_id} - {None}
    return (
        len(tokens),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
        sorted(item_ids),
    )


BENCHMARK_WORDS = words(30, 1)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:20])),
    (2, "Éa b_c"),
    (3, None),
    (4, "?!"),
    (None, "ab ab"),
]
BENCHMARK_ITEMS += BENCHMARK_ITEMS[:1]
ROWS = [
    (
        1,
        f"{make_text(40, 2)} {'-,'.join(BENCHMARK_WORDS).encode().upper().decode()}. {make_text(9, 3)}",
    ),
    (2, " ".join(BENCHMARK_WORDS[:12])),
    (3, " ".join(BENCHMARK_WORDS[:13] + words(247, 4))),
    (4, " ".join(BENCHMARK_WORDS[:13] + words(248, 4))),
    (5, "ÉA B C éa b c"),
    (5, "same id, clean text"),
    (None, " ".join(BENCHMARK_WORDS[17:])),
    (None, " ".join(BENCHMARK_WORDS[18:])),
    (6, f"{make_text(20_000, 5)} {' '.join(BENCHMARK_WORDS)}"),
    *make_edge_case_rows(),
]


def test_contamination_matches_brute_force(spark):
    contamination_df = measure_contamination(
        PositionalIndex.build(make_corpus_df(spark, ROWS * 2)),
        make_corpus_df(spark, BENCHMARK_ITEMS, id_name="item_id"),
    )
    actual = contamination_df.select(
        "doc_id", "n_words", "n_hit", "contaminated", "item_ids"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        [
            (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
            for doc_id, text in ROWS
        ]
        * 2
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        contamination_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_corpus_df(spark, ROWS)
    clean_df = drop_contaminated(
        docs, make_corpus_df(spark, BENCHMARK_ITEMS, id_name="item_id")
    )
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        row for row in ROWS if not brute_force_contamination(row[1], BENCHMARK_ITEMS)[2]
    )


def test_saved_index_supports_proximity_search(spark, folder):
    rng, slop = random.Random(0), 2
    texts = [rng.choices("abcdef", k=40) for _ in range(20)]
    phrases = [rng.choices("abcdef", k=size) for size in (0, 1, 2, 3, 4, 5)] + [
        ["a", "unknown"]
    ]
    PositionalIndex.build(
        make_corpus_df(spark, [(n, " ".join(text)) for n, text in enumerate(texts)]),
        folder,
    )
    queries_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id INT, terms ARRAY<STRING>"
    )
    matches_df = (
        PositionalIndex.load(spark, folder)
        .search(queries_df, slop)
        .select("phrase_id", "doc.doc_id", "start", "end")
    )
    expected = [
        (phrase_id, doc_id, *match.span(1))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for match in re.finditer(f"(?=({'.*?'.join(phrase)}))", "".join(text))
        if 0 < len(match[1]) <= len(phrase) + slop
    ]
    assert sort_rows(matches_df.collect()) == sort_rows(expected)
