"""Helpers for inspecting the physical plans of the DataFrames a job writes and returns."""

import io
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

# Matches a partial aggregate keyed on the full reading and captures its input operator.
_REPLAY_DEDUP_PATTERN = (
    r"HashAggregate\(keys=\[msg_key#.*normalizenanandzero.*\n"
    r"(?:.* (?:Project|AQEShuffleRead|ShuffleQueryStage) .*\n)*"
    r"(.*)"
)


def capture_query_plans(job: Callable[..., DataFrame], *args) -> str:
    """Run a job and return the physical plans of every DataFrame it writes or returns."""
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer: DataFrameWriter, df: DataFrame) -> None:
        df.explain()
        original_init(writer, df)

    with redirect_stdout(io.StringIO()) as plans, patch.object(
        DataFrameWriter, "__init__", explain_and_init
    ):
        job(*args).explain()
    return plans.getvalue()


def assert_replay_dedup_is_rebalanced(plans: str) -> None:
    input_nodes = re.findall(_REPLAY_DEDUP_PATTERN, plans)
    assert input_nodes
    assert [
        node for node in input_nodes if "REBALANCE_PARTITIONS_BY_COL" not in node
    ] == []
