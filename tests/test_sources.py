import io
import json
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.operators.messages import decode_messages, encode_messages, to_wire
from skyledger.plans import steps
from skyledger.schema import WIRE_NAMES
from skyledger.sources import archive_http, period_table
from skyledger.sources.files import SharedPath
from skyledger.sources.load_table import LoadPartitionedTable
from skyledger.sources.period_table import PeriodPartitionedTable
from skyledger.sources.scratch import materialize, shared_root
from skyledger.sources.topic import ParquetTopic, KafkaTopic, from_kafka_records
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    collect_sorted_column,
    make_df,
    hour,
    make_landing_df,
    make_reading,
    make_request,
)
from tests.compare import assert_same_rows

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
MARCH = date(2024, 3, 5)
DAY_SCHEMA = "day DATE, id INT, value INT"


def test_http_client_parses_success_and_error_responses(monkeypatch):
    queries = []
    payload = {
        "latitude": 34.02,
        "timezone_abbreviation": "JST",
        "hourly": {"time": [0, 3600], "is_day": [0, 1], "precipitation": [0.1, None]},
    }

    def fake_urlopen(url, timeout):
        queries.append(parse_qs(urlsplit(url).query))
        if len(queries) > 1:
            raise HTTPError(url, 429, "Too Many Requests", None, None)
        return io.BytesIO(json.dumps(payload).encode())

    monkeypatch.setattr(archive_http, "urlopen", fake_urlopen)
    client = archive_http.ArchiveHttpClient("https://archive.invalid/v1/archive")
    response = client(make_request(1, variables=["precipitation", "is_day"]))
    assert (queries[0]["hourly"], queries[0]["start_date"]) == (
        ["precipitation,is_day"],
        ["2024-01-01"],
    )
    assert (
        response["location_id"],
        response["latitude"],
        response["timezone_abbreviation"],
    ) == (1, 34.02, b"JST")
    assert list(response["hourly"].values()) == [0, 7200, 3600, [[0.1, None], [0, 1]]]
    assert client(make_request(2)) == {"http_status": 429}


@given(
    st.lists(
        st.tuples(st.text(), st.floats(allow_nan=False, allow_infinity=False)),
        min_size=50,
        max_size=50,
    )
)
def test_encode_decode_round_trip(spark, values):
    df = make_landing_df(
        spark,
        [
            make_reading(i, hour(i), city=city, elevation=elevation)
            for i, (city, elevation) in enumerate(values)
        ],
    )
    assert_same_rows(decode_messages(encode_messages(to_wire(df))), df, tolerance=0)


def test_encoded_values_are_json_with_exactly_the_wire_fields(spark, awkward_dir):
    encoded = steps.json_encode(spark, awkward_dir).collect()
    assert {tuple(json.loads(row.msg_value)) for row in encoded} == {WIRE_NAMES}
    assert_same_rows(
        [(row.msg_key,) for row in encoded],
        steps.message_key(spark, awkward_dir).select("msg_key"),
    )


def test_parquet_topic_appends_with_increasing_offsets(spark, folder):
    topic = ParquetTopic(f"{folder}/topic")
    assert topic.read(spark).isEmpty()
    for value in (b"first", b"second"):
        topic.publish(
            make_df(
                spark, "msg_key BINARY, msg_value BINARY", [(b"k", value)] * 20
            ).repartition(3)
        )
    messages = topic.read(spark).orderBy("msg_offset").collect()
    assert [row.msg_value for row in messages] == [b"first"] * 20 + [b"second"] * 20
    assert len({row.msg_offset for row in messages}) == 40


def test_kafka_records_get_unique_offsets_and_utc_timestamps(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    sent_at = datetime(2024, 1, 1, tzinfo=UTC)
    records = [
        (b"k", b"v", partition, offset, sent_at)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    messages = from_kafka_records(make_df(spark, schema, records))
    assert len(set(collect_sorted_column(messages, "msg_offset"))) == 4
    assert set(collect_sorted_column(messages, "appended_at")) == {datetime(2024, 1, 1)}
    assert (
        KafkaTopic("broker:9092", "weather").read_options()["startingOffsets"]
        == "earliest"
    )


def test_append_is_idempotent_per_load_id(spark, folder):
    table = LoadPartitionedTable(f"{folder}/table", "id INT")
    for load_id, value in (("a", 1), ("b", 2), ("b", 2)):
        table.append(make_df(spark, "id INT", [(value,)]), load_id)
    assert_same_rows(table.read(spark), [(1,), (2,)])


def test_view_reflects_replaced_table(spark, folder):
    warehouse = Warehouse("odd_folder", f"{folder}/it's here")
    warehouse.replace_table("numbers", spark.range(2))
    warehouse.replace_view(
        spark, "doubled", f"SELECT id * 2 AS id FROM {warehouse.qualified('numbers')}"
    )
    warehouse.replace_table("numbers", spark.range(5, 7))
    assert collect_sorted_column(warehouse.read(spark, "doubled"), "id") == [10, 12]


def test_scratch_tables_are_written_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_directory_listing_preserves_special_characters(spark, folder):
    names = ["a,b", "{c}", "d e"]
    for name in names:
        Path(folder, name).touch()
    assert sorted(SharedPath(spark, folder).child_names()) == sorted(names)


def test_make_temporary_folder_rejects_existing_path(spark, folder):
    with pytest.raises(FileExistsError):
        SharedPath(spark, folder).make_temporary_folder()


@pytest.fixture
def months(spark, folder):
    table = PeriodPartitionedTable(spark, f"{folder}/table", DAY_SCHEMA, "day", "month")
    table.append(
        make_df(
            spark, DAY_SCHEMA, [(JANUARY, 1, 0), (FEBRUARY, 1, 0), (FEBRUARY, 2, 0)]
        )
    )
    return table


def test_upsert_does_not_rewrite_unaffected_partitions(spark, months):
    january_files = {
        path for path in months.read().inputFiles() if "period=2024-01" in path
    }
    updates = make_df(spark, DAY_SCHEMA, [(FEBRUARY, 1, 7), (MARCH, 1, 8)])
    months.upsert(updates, ["day", "id"], touched=updates.select("day", "id"))
    assert_same_rows(
        months.read(),
        [(JANUARY, 1, 0), (FEBRUARY, 1, 7), (FEBRUARY, 2, 0), (MARCH, 1, 8)],
    )
    assert january_files and january_files <= set(months.read().inputFiles())


def test_upsert_can_delete_all_rows_in_partition(spark, months):
    months.upsert(
        make_df(spark, DAY_SCHEMA, []),
        ["day"],
        touched=make_df(spark, "day DATE", [(FEBRUARY,)]),
    )
    assert_same_rows(months.read(), [(JANUARY, 1, 0)])


def test_read_for_update_compacts_partition_with_many_small_files(
    spark, months, monkeypatch
):
    monkeypatch.setattr(period_table, "MAX_SPARE_FILES", 2)
    df = make_df(spark, DAY_SCHEMA, [(JANUARY, 1, 0)])
    for _ in range(3):
        months.append(df)
    january_df = months.read_for_update(near=df)
    assert (january_df.count(), len(january_df.inputFiles())) == (4, 1)


def test_interrupted_partition_swap_loses_no_data(spark, folder, months, monkeypatch):
    original_write_text = SharedPath.write_text

    def write_text_then_fail(self, text):
        original_write_text(self, text)
        raise InterruptedError

    updates = make_df(spark, DAY_SCHEMA, [(FEBRUARY, 1, 7)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_text", write_text_then_fail)
        months.upsert(updates, ["day", "id"], touched=updates.select("day", "id"))
    # Simulate the worst-case failure: the old files are deleted but the new ones are not yet in place.
    for file in Path(folder, "table", "period=2024-02-01").iterdir():
        file.unlink()
    reopened = PeriodPartitionedTable(
        spark, f"{folder}/table", DAY_SCHEMA, "day", "month"
    )
    for read in (reopened.read, reopened.read_for_update, reopened.read):
        assert_same_rows(read(), [(JANUARY, 1, 0), (FEBRUARY, 1, 7), (FEBRUARY, 2, 0)])
