"""Learn the word list for the `flagged_words` quality rule from documents labelled toxic or non-toxic.

A fixed blocklist covers only one language. Labels identify abusive words in the languages the corpus actually contains,
and the result is still a plain list that can be reviewed and edited by hand.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import bounded_sample, materialize_lookup, materialize
from skyledger.llm.postings import term_of

# All ASCII characters except letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MAX_WORD_BYTES = 64
DEDUP_MINHASHES = 4


def learn_flagged_words(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_words: int = 10_000,
    min_ratio: float = 10.0,
    min_evidence: float = 8.0,
) -> list[str]:
    """Return words that indicate toxicity, strongest evidence first, using at most `max_labels` `doc_id, toxic` rows.

    A word qualifies if its relative frequency is at least `min_ratio` times as high in toxic documents as in others, and
    its log-likelihood ratio against chance is at least `min_evidence`. Only the top `max_words` are returned. A word
    is a run of letters, with A to Z lowercased; texts are never truncated.

    Duplicate rows, exact duplicates and near-duplicates count once. Null texts and documents with a null id, a null
    label or conflicting labels are skipped. The list is empty unless both classes are present. Other columns are ignored.
    """
    doc_words = _deduplicate_examples(_sample_examples(docs, labels, max_labels))
    doc_words = doc_words.select(
        "toxic", F.explode(F.array_distinct("words")).alias("word")
    )
    doc_words = doc_words.filter(F.octet_length("word") <= MAX_WORD_BYTES)
    counts = materialize(
        doc_words.groupBy("word").agg(
            F.count_if("toxic").alias("bad"), F.expr("count_if(NOT toxic) AS good")
        )
    )
    toxic_total, clean_total = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not (toxic_total and clean_total):
        return []

    n_toxic, n_clean = F.col("bad"), F.col("good")

    def log_likelihood_term(observed: Column, class_total: int) -> Column:
        expected = (n_toxic + n_clean) * (class_total / (toxic_total + clean_total))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    llr = log_likelihood_term(n_toxic, toxic_total) + log_likelihood_term(
        n_clean, clean_total
    )
    flagged = counts.filter(
        (n_toxic / toxic_total >= min_ratio * (n_clean + 0.5) / clean_total)
        & (llr >= min_evidence)
    )
    return [
        row.word
        for row in flagged.orderBy(llr.desc(), "word").limit(max_words).collect()
    ]


def _sample_examples(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Return `toxic` and `words` for a bounded sample, with an `example` key whose order is independent of partitioning."""
    toxic = F.col("toxic").cast("boolean")
    labels_by_doc = labels.groupBy("doc_id").agg(
        F.min(toxic).alias("toxic"), F.max(toxic).alias("ever_toxic")
    )
    consistent_labels = labels_by_doc.filter(
        F.col("toxic") == F.col("ever_toxic")
    ).select("doc_id", "toxic")
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(consistent_labels, max_labels)), "doc_id"
    )
    words = F.transform(F.array_remove(F.split("text", SEPARATORS), ""), term_of)
    example_key = F.struct(
        F.xxhash64("doc_id", "text").alias("content"),
        F.monotonically_increasing_id().alias("copy"),
    )
    return materialize(
        labelled_docs.select(
            example_key.alias("example"), "toxic", words.alias("words")
        )
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicates, keeping the examples that rank first in all of their word-bigram MinHash buckets.

    Otherwise, every rare word in a toxic text with a thousand near-duplicates would appear statistically significant.
    """

    def minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("pairs", lambda bigram: F.xxhash64(bigram, F.lit(seed)))
        )

    bigrams = F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))
    )
    with_bigrams = examples.filter(F.size("words") > 0).select(
        "example", bigrams.alias("pairs")
    )
    buckets = with_bigrams.select(
        "example",
        F.explode(F.array(*map(minhash, range(DEDUP_MINHASHES)))).alias("family"),
    )
    first_per_bucket = buckets.groupBy("family").agg(F.min("example").alias("example"))
    representatives = (
        first_per_bucket.groupBy("example")
        .count()
        .filter(F.col("count") == DEDUP_MINHASHES)
    )
    return examples.join(materialize_lookup(representatives), "example", "left_semi")
