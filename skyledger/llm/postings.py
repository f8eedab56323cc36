"""A positional inverted index over a corpus, built and searched using only DataFrame operations."""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import materialize_lookup, bloom_prefilter, materialize

# All non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Number of posting lists read in full per phrase. The rest are probed only where these intersect.
N_RAREST_POSTING_LISTS = 2


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda word: word != ""
    )


def term_of(word: Column) -> Column:
    """Lowercase A-Z in a word, leaving all other characters unchanged."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Equal id and text give the same key."""
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"))


@dataclass(frozen=True)
class PositionalIndex:
    """A table with one posting `term, doc_id, text_hash, position` for every word in a corpus.

    Like a search engine index, it is sharded by document, so building it needs no shuffle and frequent terms cause no
    skew. A document's first posting also stores `n_words`; a document with no words gets one posting with a null term.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> Self:
        """Index every word of every row, and store the index at `path` or in scratch space."""
        tokenized = docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            split_words("text").alias("words"),
        )
        tokens = tokenized.select(
            "doc_id", "text_hash", F.size("words").alias("n"), "words"
        )
        tokens = tokens.select(
            "doc_id",
            "text_hash",
            "n",
            F.posexplode_outer("words").alias("position", "word"),
        )
        n_words = F.when(F.coalesce("position", F.lit(0)) == 0, F.col("n")).alias(
            "n_words"
        )
        postings = tokens.select(
            term_of(F.col("word")).alias("term"),
            "doc_id",
            "text_hash",
            "position",
            n_words,
        )
        return cls(materialize(postings, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return `doc` (see `document_key`) and `n_words` for every indexed row."""
        first_postings = self.postings.filter(F.col("n_words").isNotNull())
        return first_postings.select(
            F.struct("doc_id", "text_hash").alias("doc"), F.col("n_words").cast("long")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all matches `phrase_id, doc, start, end` (word offsets) of phrases with unique `phrase_id` and `terms`.

        A phrase matches where its terms appear in order with at most `slop` intervening words in total. If several
        matches share a start, the shortest is returned. A phrase with no terms never matches.

        Subtracting a term's offset in the phrase from its positions gives a list of candidate starts. These lists are
        intersected rarest term first, so postings for frequent words are shuffled only where a match is likely.
        """
        terms = self._rarest_first(phrases)
        keys = ["phrase_id", "doc", "start"]
        starts = materialize(self._possible_starts(terms, 1, slop).distinct())
        for rank in range(2, N_RAREST_POSTING_LISTS + 1):
            candidates = bloom_prefilter(
                self._possible_starts(terms, rank, slop), starts, *keys
            )
            starts = materialize(candidates.join(starts, keys, "left_semi").distinct())

        probes = starts.join(terms, "phrase_id").withColumn("gap", _explode_gaps(slop))
        probes = probes.filter((F.col("offset") > 0) | (F.col("gap") == 0))
        probes = probes.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("gap")
        )
        hits = probes.join(
            bloom_prefilter(self._entries(), starts, "doc.doc_id"),
            ["doc", "position", "term"],
            "left_semi",
        )
        hits_by_start = hits.groupBy(*keys, "n_terms").agg(
            F.collect_set(F.struct("offset", "gap")).alias("seen")
        )
        prefix_matches = hits_by_start.select(
            *keys, "n_terms", _match_terms_in_order(F.sort_array("seen")).alias("walk")
        )
        full_matches = prefix_matches.filter(
            F.col("walk.offset") == F.col("n_terms") - 1
        )
        return full_matches.select(
            *keys, (F.col("start") + F.col("n_terms") + F.col("walk.gap")).alias("end")
        )

    def _entries(self) -> DataFrame:
        return self.postings.select(
            "term", F.struct("doc_id", "text_hash").alias("doc"), "position"
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its `offset` in the phrase and `rank` by ascending corpus frequency."""
        n_terms = F.size("terms").alias("n_terms")
        terms = phrases.select(
            "phrase_id", n_terms, F.posexplode("terms").alias("offset", "term")
        )
        term_postings = self.postings.join(
            materialize_lookup(terms.select("term").distinct()), "term", "left_semi"
        )
        term_counts = terms.join(
            materialize_lookup(term_postings.groupBy("term").count()), "term", "left"
        )
        rank = F.row_number().over(
            Window.partitionBy("phrase_id").orderBy(
                F.asc_nulls_first("count"), "offset"
            )
        )
        return materialize_lookup(
            term_counts.select(
                "phrase_id", "n_terms", "offset", "term", rank.alias("rank")
            )
        )

    def _possible_starts(self, terms: DataFrame, rank: int, slop: int) -> DataFrame:
        """Return offset-adjusted postings for each phrase's term at `rank`, capped at the phrase's number of terms."""
        term_postings = self._entries().join(
            terms.filter(F.col("rank") == F.least(F.lit(rank), "n_terms")), "term"
        )
        start = F.col("position") - F.col("offset") - F.col("gap")
        return (
            term_postings.withColumn("gap", _explode_gaps(slop))
            .filter(start >= 0)
            .select("phrase_id", "doc", start.alias("start"))
        )


def _explode_gaps(slop: int) -> Column:
    """Generate one row for each possible number of intervening words before a term in a match."""
    return F.explode(F.lit(list(range(slop + 1)))) if slop else F.lit(0)


def _match_terms_in_order(hits: Column) -> Column:
    """Greedily match each term at the earliest position after the previous one and return the last `offset, gap`."""

    def advance(acc: Column, hit: Column) -> Column:
        is_next_term = (hit["offset"] == acc["offset"] + 1) & (hit["gap"] >= acc["gap"])
        return F.when(is_next_term, hit).otherwise(acc)

    return F.aggregate(
        hits, F.struct(F.lit(-1).alias("offset"), F.lit(0).alias("gap")), advance
    )
