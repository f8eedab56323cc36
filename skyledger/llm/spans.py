"""Spans of a text: finding, blanking out, merging and listing them. Ends are exclusive."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.texts import decode_utf8_lossy

FINDINGS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


class Finding(NamedTuple):
    """Something found in a text, with its place in code points."""

    kind: str
    start: int
    end: int


# A scanner runs in a task. It gets texts as valid UTF-8 bytes, or null, and gives the findings of each.
Scanner = Callable[[pa.Array], Iterable[Sequence[Finding]]]


def scan_text_column(text: Column, scanner: Scanner) -> Column:
    @F.arrow_udf(FINDINGS_TYPE)
    def scan_texts(texts: pa.Array) -> pa.Array:
        finding = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        return pa.array(list(scanner(texts)), pa.list_(finding))

    return scan_texts(F.make_valid_utf8(text).cast("binary"))


def redact(text: Column, scanner: Scanner, placeholder: str) -> Column:
    """The text with one placeholder for each run of overlapping findings. Without findings it stays as it is."""

    def blank_out(whole: str, found: Sequence[Finding]) -> str:
        parts, reach = [], 0
        for start, end in sorted((finding.start, finding.end) for finding in found):
            if start >= reach:
                parts += [whole[reach:start], placeholder]
            reach = max(reach, end)
        return "".join([*parts, whole[reach:]])

    @F.arrow_udf("STRING")
    def changed_texts(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scanner(texts))
        changed = [
            blank_out(decode_utf8_lossy(raw.as_py()), found) if found else None
            for raw, found in scanned
        ]
        return pa.array(changed, pa.string())

    return F.coalesce(changed_texts(F.make_valid_utf8(text).cast("binary")), text)


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """One row per document key, whose `spans` are the maximal runs that its rows `start, end` cover, in order."""
    in_order = Window.partitionBy(key).orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.select(key, "start", "end", (F.col("start") > reach).alias("opens"))
    run = F.count_if("opens").over(in_order)
    merged = opened.withColumn("run", run).groupBy(key, "run")
    merged = merged.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def total_span_length(spans: Column | str) -> Column:
    """The total length of spans that do not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def empty_if_null(values: str) -> Column:
    """An array column, empty where an outer join left it null."""
    return F.coalesce(values, F.array()).alias(values)


def filter_by_kind(findings: Column | str, kinds: Sequence[str]) -> Column:
    return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))


def format_findings(findings: Column | str) -> Column:
    """Findings as `kind:start:end`, joined by commas."""
    entries = F.transform(
        findings,
        lambda finding: F.concat_ws(":", *(finding[name] for name in Finding._fields)),
    )
    return F.array_join(entries, ",")
