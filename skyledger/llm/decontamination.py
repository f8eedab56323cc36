"""Detect benchmark contamination in training documents by searching a positional index for each item's word windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import materialize_lookup, materialize
from skyledger.llm.postings import PositionalIndex, document_key, term_of, split_words
from skyledger.llm.spans import total_span_length, merge_spans, empty_if_null


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id, text_hash, n_words, n_hit, contaminated, item_ids` and `spans` (in words) per indexed row.

    A window is `window` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is shorter.
    `n_hit` counts the words inside any window match. A document is contaminated if it has a match and at least
    `min_percent` percent of its words are matched. `slop` is the number of extra words allowed within a match.

    Null or empty text has no words, in either input. An item with a null id produces matches but is omitted from
    `item_ids`, and duplicate item ids are listed once. Each document row is scored on its own full text, even if its id
    is null or duplicated. If the benchmark is empty, no document is contaminated.
    """
    windows = materialize(build_benchmark_windows(benchmark, window))
    matches = materialize(
        index.search(windows.select("phrase_id", "terms").distinct(), slop)
    )
    item_matches = (
        matches.select("doc", "phrase_id")
        .distinct()
        .join(windows.select("phrase_id", "item_id"), "phrase_id")
    )
    items_by_doc = item_matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    doc_matches = index.documents().join(
        merge_spans(matches, "doc").join(items_by_doc, "doc"), "doc", "left"
    )
    n_hit = total_span_length(empty_if_null("spans"))
    is_contaminated = (
        (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    ).alias("contaminated")
    return doc_matches.select(
        "doc.*",
        "n_words",
        n_hit.alias("n_hit"),
        is_contaminated,
        empty_if_null("item_ids"),
        empty_if_null("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination` and return the rest unchanged."""
    scored_docs = measure_contamination(
        PositionalIndex.build(docs), benchmark, window, min_percent, slop
    )
    contaminated_keys = materialize_lookup(
        scored_docs.filter("contaminated").select(
            F.struct("doc_id", "text_hash").alias("doc")
        )
    )
    return docs.join(
        contaminated_keys,
        document_key(docs["doc_id"], docs["text"]) == contaminated_keys["doc"],
        "left_anti",
    )


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct `item_id, phrase_id, terms` rows. Identical windows share an id, so each is searched once."""
    items = benchmark.select(
        "item_id", F.transform(split_words("text"), term_of).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    windows = (
        items.filter(F.size("words") > 0)
        .select("item_id", F.explode(ngrams).alias("terms"))
        .distinct()
    )
    return windows.select(
        "item_id",
        F.unhex(F.md5(F.array_join("terms", " "))).alias("phrase_id"),
        "terms",
    )
