"""A self-join of documents on the Jaccard index of their word shingles, with Bayesian pruning of candidates.

1. Exact duplicates are collapsed into one node, weighted by their count.
2. Nodes that share a MinHash band go into the same bucket. A large bucket is split into blocks, and each pair of blocks
   forms a tile of bounded size. Buckets are never truncated.
3. Within a tile, pairs are pruned using signatures alone. Texts are fetched only for the remaining candidate pairs.
4. Candidates are verified exactly. Each tile emits per-node link counts and a spanning forest, never the full pair list.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    group_offsets,
    to_list_array,
    to_numpy,
    group_indices,
    portions,
    to_struct_array,
)
from skyledger.llm.frames import (
    materialize_lookup,
    bloom_prefilter,
    materialize,
    text_bytes,
)
from skyledger.llm.minhash import (
    VALUES_PER_BAND,
    VALUES_PER_STEP,
    ShingleSets,
    SimilarityConfig,
    iter_candidate_pairs,
    compute_signatures,
)
from skyledger.llm.texts import CHUNK_BYTES, TextBatch, byte_sizes, iter_text_chunks
from skyledger.operators.components import find_component_roots, with_component
from skyledger.operators.shuffles import repartition_for_explode

BLOCK_NODES = 256
BLOCK_SHINGLES = 2**18
TILE_KEYS = ("band", "bucket", "low_block", "high_block")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` (the number of other similar rows) for each row.

    A cluster is a connected component of similar rows, and `class_id` is its minimum `doc_id` (null if all are null).
    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one shingle,
    and texts are never truncated. Null, empty or blank texts have no links. Every row is counted, so duplicate rows are
    linked to each other. Other columns are ignored, and empty input gives empty output.
    """
    rows, clusters = _assign_clusters(docs, similarity, block_nodes)
    return rows.join(clusters, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_per_cluster(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per `cluster_near_duplicates` cluster, choosing the lowest `doc_id` (nulls last)."""
    clusters = _assign_clusters(docs, similarity, BLOCK_NODES)[1]
    rows = docs.select(F.struct("*").alias("row"), _text_digest().alias("digest"))
    singletons = rows.join(
        materialize_lookup(clusters.select("digest")), "digest", "left_anti"
    )
    candidates = rows.join(
        materialize_lookup(clusters.filter("leads").select("digest", "class_id")),
        "digest",
    )
    representatives = candidates.filter(
        F.col("row.doc_id").eqNullSafe(F.col("class_id"))
    ).dropDuplicates(["digest"])
    return singletons.select("row.*").union(representatives.select("row.*"))


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, 16)


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return `doc_id, digest` for every row, and the cluster assignment of each digest that has links."""
    sketched = docs.select(
        "doc_id",
        _text_digest().alias("digest"),
        _minhash_signature(text_bytes(), similarity).alias("sketch"),
    )
    rows = materialize(sketched.select("doc_id", "digest", "sketch.*"))
    by_digest = rows.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes = by_digest.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    tile_members = _assign_tiles(nodes, block_nodes).join(
        nodes.select("node", "signature"), "node"
    )
    member_schema = "band INT, bucket BIGINT, low_block BIGINT, high_block BIGINT, block BIGINT, node BIGINT"
    candidates = materialize(
        _group_by_tile(tile_members, "signature").mapInArrow(
            partial(_prune_candidates, similarity=similarity), member_schema
        )
    )

    candidate_nodes = materialize(
        nodes.join(candidates.select("node").distinct(), "node", "left_semi")
    )
    texts = bloom_prefilter(
        docs.select(_text_digest().alias("digest"), text_bytes().alias("text")),
        candidate_nodes,
        "digest",
    )
    with_text = candidates.join(
        candidate_nodes.join(texts.dropDuplicates(["digest"]), "digest"), "node"
    )
    verify = partial(_verify_candidates, similarity=similarity)
    links = materialize(
        _group_by_tile(with_text, "signature", "copies", "text").mapInArrow(
            verify, "a BIGINT, b BIGINT, n BIGINT"
        )
    )

    link_counts = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("n").alias("partners")
    )
    n_links = (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")
    linked_nodes = nodes.join(link_counts, "node", "left").select(
        "node", "digest", "first_id", "copies", n_links
    )
    linked_nodes = materialize(
        with_component(
            linked_nodes.filter(F.col("n_links") > 0),
            links.filter(F.col("a") != F.col("b")),
        )
    )
    clusters = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", F.struct(F.isnull("first_id"), "first_id", "digest")).alias(
            "leader"
        ),
    )
    is_representative = (F.col("node") == F.col("leader")).alias("leads")
    clusters = linked_nodes.join(materialize(clusters), "component").select(
        "digest", "class_id", "class_size", "n_links", is_representative
    )
    return rows.select("doc_id", "digest"), clusters


def _minhash_signature(text: Column, similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("n_shingles BIGINT, signature ARRAY<BIGINT>")
    def sketch_texts(column: pa.Array) -> pa.Array:
        sketches = []
        for _, texts in iter_text_chunks(column):
            shingles, counts = texts.shingles(similarity.shingle_words)
            bands = compute_signatures(shingles, counts, similarity.bands).ravel()
            sketches.append(
                to_struct_array(
                    n_shingles=counts,
                    signature=to_list_array(
                        np.full(len(texts), similarity.bands), bands
                    ),
                )
            )
        return pa.concat_arrays(sketches)

    return sketch_texts(text)


def _assign_tiles(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node to tiles: one per block of every bucket that it shares with another node."""
    bands = nodes.select(
        "node", "n_shingles", F.posexplode("signature").alias("band", "bucket")
    )
    blocks_by_shingles = (
        F.sum(F.least("n_shingles", F.lit(BLOCK_SHINGLES))) / BLOCK_SHINGLES
    )
    n_blocks = F.ceil(F.greatest(F.count("*") / block_nodes, blocks_by_shingles))
    buckets = bands.groupBy("band", "bucket").agg(
        F.count("*").alias("n"), n_blocks.alias("blocks")
    )
    shared_buckets = materialize(buckets.filter(F.col("n") > 1))
    members = bloom_prefilter(bands, shared_buckets, "band", "bucket").join(
        shared_buckets, ["band", "bucket"]
    )
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    block_pairs = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return block_pairs.withColumns(tile_columns).select(*TILE_KEYS, "block", "node")


def _group_by_tile(tile_members: DataFrame, *columns: str) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("block", "node", *columns)))
    return (
        repartition_for_explode(tile_members, *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .agg(members.alias("members"))
    )


class _Seating(NamedTuple):
    """The flattened members of a batch of tiles, each with the index range of the members to compare it with."""

    signature: np.ndarray
    band: np.ndarray
    first_partner: np.ndarray
    n_partners: np.ndarray

    def part(self, rows: slice) -> "_Seating":
        first_partner = self.first_partner[rows] - rows.start
        return _Seating(
            self.signature[rows], self.band[rows], first_partner, self.n_partners[rows]
        )


def _build_tile_layout(tiles: pa.RecordBatch) -> _Seating:
    members = tiles["members"].flatten()
    sizes = to_numpy(tiles["members"].value_lengths())
    tile_idx = group_indices(sizes)
    offsets = group_offsets(sizes)
    low_block = to_numpy(tiles["low_block"])
    high_block = to_numpy(tiles["high_block"])
    in_low_block = to_numpy(members.field("block")) == low_block[tile_idx]
    high_block_start = (
        offsets[:-1] + np.bincount(tile_idx[in_low_block], minlength=len(sizes))
    )[tile_idx]
    first_partner = np.where(
        (low_block == high_block)[tile_idx],
        np.arange(len(tile_idx)) + 1,
        high_block_start,
    )
    signature = to_numpy(members.field("signature").flatten()).reshape(
        len(tile_idx), -1
    )
    return _Seating(
        signature,
        to_numpy(tiles["band"])[tile_idx],
        first_partner,
        (offsets[tile_idx + 1] - first_partner) * in_low_block,
    )


def _pruning_thresholds(similarity: SimilarityConfig) -> list[int]:
    comparison_counts = range(
        VALUES_PER_STEP, similarity.bands * VALUES_PER_BAND + 1, VALUES_PER_STEP
    )
    return [similarity.least_agreements(count) for count in comparison_counts]


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the tile assignments of nodes that belong to at least one candidate pair in that tile."""
    thresholds = _pruning_thresholds(similarity)
    for tiles in batches:
        members = tiles["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for left, right in iter_candidate_pairs(*_build_tile_layout(tiles), thresholds):
            is_candidate[left] = is_candidate[right] = True
        tile_idx = group_indices(to_numpy(tiles["members"].value_lengths()))[
            is_candidate
        ]
        member_columns = {
            name: members.field(name).filter(is_candidate) for name in ("block", "node")
        }
        yield pa.record_batch(
            {name: tiles[name].take(tile_idx) for name in TILE_KEYS} | member_columns
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify pairs exactly and yield, per tile, each linked node `a`, its component root `b` and its linked row count `n`."""
    thresholds = _pruning_thresholds(similarity)
    for tiles in batches:
        members = tiles["members"].flatten()
        layout = _build_tile_layout(tiles)
        node_ids = to_numpy(members.field("node"))
        row_counts = to_numpy(members.field("copies"))
        root_ids = np.zeros(len(node_ids), np.int64)
        n_links = np.zeros(len(node_ids), np.int64)
        for rows, shingle_sets in _shingle_sets(
            tiles["members"], similarity.shingle_words
        ):
            root_idx = np.arange(rows.stop - rows.start)
            for left, right in iter_candidate_pairs(*layout.part(rows), thresholds):
                is_similar = shingle_sets.jaccard(left, right) >= similarity.threshold
                left, right = left[is_similar], right[is_similar]
                np.add.at(n_links[rows], left, row_counts[rows][right])
                np.add.at(n_links[rows], right, row_counts[rows][left])
                root_idx = find_component_roots(
                    len(root_idx), root_idx[left], root_idx[right]
                )[root_idx]
            root_ids[rows] = node_ids[rows][root_idx]
        yield pa.record_batch({"a": node_ids, "b": root_ids, "n": n_links}).filter(
            pa.array(n_links > 0)
        )


def _shingle_sets(
    members: pa.ListArray, shingle_words: int
) -> Iterator[tuple[slice, ShingleSets]]:
    """Yield the row slice and shingle sets of each tile. Small tiles are hashed in batches."""
    texts = members.flatten().field("text")
    tile_offsets = group_offsets(to_numpy(members.value_lengths()))
    for chunk in portions(
        np.add.reduceat(byte_sizes(texts), tile_offsets[:-1]), CHUNK_BYTES
    ):
        base_row = tile_offsets[chunk.start]
        shingles, counts = TextBatch.of(
            texts[base_row : tile_offsets[chunk.stop]]
        ).shingles(shingle_words)
        offsets = group_offsets(counts)
        for start, end in zip(
            tile_offsets[chunk] - base_row, tile_offsets[1:][chunk] - base_row
        ):
            yield slice(base_row + start, base_row + end), ShingleSets(
                shingles[offsets[start] : offsets[end]], counts[start:end]
            )
