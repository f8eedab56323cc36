import io
import json
import tomllib
from pathlib import Path

from skyledger import deploy
from skyledger.schema import MEASURES
from skyledger.sources import archive_http
from tests.builders import day, make_df, make_hourly, make_place
from tests.compare import assert_same_rows

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "site.toml"


def test_pipeline_loads_http_response_through_database_into_fact_table(
    spark, folder, monkeypatch
):
    start = make_hourly()["time_start"]
    response = {
        "latitude": 34.0,
        "longitude": 131.2,
        "elevation": 12.0,
        "utc_offset_seconds": 32400,
        "timezone_abbreviation": "JST",
        "hourly": {"time": [start, start + 3600], **dict.fromkeys(MEASURES, [0.1, 2])},
    }
    monkeypatch.setattr(
        archive_http,
        "urlopen",
        lambda url, timeout: io.BytesIO(json.dumps(response).encode()),
    )
    Path(folder, "locations.csv").write_text(
        "location_id,latitude,longitude\n4,34.01,131.21\n"
    )
    make_df(spark, "gazetteer", [make_place(1, city="Aoba")]).write.parquet(
        f"{folder}/gazetteer"
    )
    config_path = Path(folder, "site.toml")
    config_path.write_text(f"""
        root = "{folder}/site"
        csv_inbox = "{folder}/site/hourly_csv"
        [archive]
        url = "https://archive.invalid"
        first_day = 2024-01-01
        last_day = 2024-01-01
        locations = "{folder}/locations.csv"
        gazetteer = "{folder}/gazetteer"
        [database]
        url = "jdbc:derby:memory:deployed;create=true"
        [warehouse]
        namespace = "deployed"
    """)
    for stage in ("extract", "publish_csv", "consume", "refresh", "dashboard"):
        deploy.main([stage, str(config_path)])
    assert spark.read.parquet(f"{folder}/site/topic").count() == 4
    assert_same_rows(
        spark.table("deployed.fact_weather"),
        [(day(0), 4, "Aoba", 34.0, 131.2, 2.0, 0.1, 2.0, 0.1, 2.1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/site/load_report").select(
            "source_rows", "staged_rows"
        ),
        [(4, 2)],
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/site/dashboard"),
        [(day(0), day(0), "Aoba", 1, 2.0, 0.1, 2.1)],
    )
