"""Packing pieces into training sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Pieces of equal length are interchangeable, so the plan is built from the length histogram, whose size is bounded by
the sequence capacity regardless of corpus size. This allows a single global plan rather than one per partition.
Spark ranks the pieces of each length, and a piece's rank determines its sequence and offset.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import materialize_lookup, materialize

PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows by `length` into sequences of at most `capacity` tokens, adding `sequence_id` and `offset`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row is placed, including duplicates; the
    order of equal-length pieces is unspecified. Rows with a null or non-positive length get nulls, and a length above
    `capacity` raises ValueError. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    by_length = pieces.select(
        F.struct("*").alias("row"), "length"
    ).sortWithinPartitions("length")
    id_cols = {
        "part": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    indexed = materialize(by_length.withColumns(id_cols))
    # Equal-length pieces have consecutive IDs within a partition, so they can be ranked without shuffling them.
    length_groups = indexed.filter(F.col("length") > 0).groupBy("part", "length")
    length_groups = length_groups.agg(
        F.min("number").alias("first_number"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col(
        "n"
    )
    length_groups = materialize_lookup(
        length_groups.select(
            "part",
            "length",
            "n",
            (n_preceding - F.col("first_number")).alias("to_rank"),
        )
    )

    by_capped_length = length_groups.groupBy(F.least("length", F.lit(capacity + 1)))
    histogram = dict(by_capped_length.agg(F.sum("n")).collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than a sequence of {capacity}."
        )
    placement_schema = pa.schema([(name, pa.int64()) for name in PLACEMENT_COLUMNS])
    placements = [
        dict(zip(PLACEMENT_COLUMNS, placement))
        for placement in _plan_placements(histogram, capacity)
    ]
    placements = spark.createDataFrame(
        pa.Table.from_pylist(placements, placement_schema)
    )

    ranked = indexed.join(length_groups, ["part", "length"], "left")
    ranked = ranked.select("row", (F.col("number") + F.col("to_rank")).alias("rank"))
    relative_rank = F.col("rank") - F.col("first_rank")
    join_cond = (
        (F.col("row.length") == F.col("length"))
        & (relative_rank >= 0)
        & (F.col("rank") < F.col("end_rank"))
    )
    placement_exprs = {
        "sequence_id": F.col("first_sequence")
        + F.call_function("div", relative_rank, F.col("per_sequence")),
        "offset": F.col("first_offset")
        + relative_rank % F.col("per_sequence") * F.col("length"),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in pieces.drop(*placement_exprs).columns
    ]
    joined = ranked.join(F.broadcast(placements), join_cond, "left")
    return joined.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in placement_exprs.items())
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, its ordered `pieces` and their concatenated `ids`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        F.array_join(F.col("parts.ids").cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of lengths, each with the number of bins it fills, until all pieces are packed.

    Each bin takes the longest remaining piece, which is the hardest to place, plus the combination that minimizes
    slack. That combination stays optimal while its pieces are available, so all its bins are allocated at once. The
    number of combinations therefore depends on the capacity, not on the number of pieces.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        combination[longest] += 1
        n_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                lengths.remove(length)
        yield combination, n_bins


def solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Return the subset of remaining pieces with the largest total up to `capacity`. `lengths` must be ascending.

    Bit s of `reachable` is set if some subset sums to s. Long pieces are tried first and the search stops at an
    exact fit, which saves the short pieces for filling gaps in later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(remaining[length], capacity // length)):
            next_reachable = reachable | (reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as rank ranges, with the fields in PLACEMENT_COLUMNS."""
    next_rank, sequence_id = Counter(), 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * count, count, sequence_id, offset
            next_rank[length] += n_bins * count
            offset += length * count
        sequence_id += n_bins
