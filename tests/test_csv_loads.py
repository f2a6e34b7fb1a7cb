"""Tests for CSV ingestion. All file contents, including malformed records, are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from fieldcast.plans.loads import (
    import_crops,
    import_weather,
    install_east_african_zones,
    load_crop_files,
    load_station_files,
)
from fieldcast.plans.streams import stream_station_csv_load
from fieldcast.plans.weather_profile import zone_climate_summary
from fieldcast.sources.csv_files import BYTE_ORDER_MARK, STATION_HEADER
from fieldcast.sources.storage import MissingInputError
from fieldcast.streaming.loads import CsvLoader
from tests.awkward import STATION_LINES
from tests.helpers import crash_before_commit, write_tables

CROP_HEADER = "Domain Code,Area Code,Element Code,Element,Item,Year Code,Year,Unit,Value,Flag,Flag Description,Note"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


def test_station_lines_are_parsed_or_quarantined(spark, folder, output_dir):
    file_name = "a b+%41.csv"
    (folder / file_name).write_bytes(
        "\r\n".join([BYTE_ORDER_MARK + STATION_HEADER, *STATION_LINES]).encode()
    )
    assert Counter(
        load_station_files(spark, str(folder), output_dir).collect()
    ) == Counter(
        [
            (file_name, datetime(2025, 1, 31), "A", "007", 1, 2, 3, 4, 5, 6),
            (
                file_name,
                datetime(2024, 9, 8, 0, 30),
                'B, "old"',
                None,
                10,
                -0.5,
                3,
                None,
                None,
                None,
            ),
            (file_name, *[None] * 9),
            (file_name, datetime(2025, 1, 31), " back\\slash ", None, 1, 2, 3, 4, 5, 6),
        ]
    )
    rejected = CsvLoader(spark, output_dir).quarantine.read().collect()
    assert Counter(row.reason for row in rejected) == {
        "field_count": 3,
        "bad_time": 6,
        "bad_number": 4,
    }
    assert all(
        row.file_name == file_name and row.raw in STATION_LINES for row in rejected
    )


def test_split_files_and_streamed_lines_quarantine_same_records(
    spark, folder, output_dir, tmp_path
):
    lines = [STATION_HEADER, *STATION_LINES * 3]
    line_records = [
        {"file_name": name, "line_no": n, "line": line}
        for name in "ab"
        for n, line in enumerate(lines, 1)
    ]
    stream_station_csv_load(
        spark,
        write_tables(tmp_path / "lines", weather_csv_lines=line_records),
        f"{output_dir}-lines",
    )
    for name in "ab":
        (folder / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    load_station_files(session, str(folder), output_dir)
    from_files, from_lines = (
        CsvLoader(spark, root).quarantine.read()
        for root in (output_dir, f"{output_dir}-lines")
    )
    assert Counter(from_files.collect()) == Counter(from_lines.collect())


def test_files_are_loaded_exactly_once_even_after_crash(spark, folder, output_dir):
    def run_load() -> list[str]:
        return sorted(
            row.file_name
            for row in load_station_files(spark, str(folder), output_dir).collect()
        )

    assert run_load() == []
    (folder / "first.csv").write_text(f"{STATION_HEADER}\n{STATION_LINES[0]}\n")
    assert run_load() == run_load() == ["first.csv"]
    (folder / "second.csv").write_text(
        f"{STATION_HEADER}\n{STATION_LINES[0]}\ntoo,short\n"
    )
    with crash_before_commit(f"{output_dir}/quarantine"), pytest.raises(
        StreamingQueryException
    ):
        run_load()
    assert run_load() == ["first.csv", "second.csv"]
    assert CsvLoader(spark, output_dir).quarantine.read().collect() == [
        ("second.csv", "field_count", "too,short")
    ]


def test_crop_records_round_trip_through_csv(spark, folder, output_dir):
    rng, expected = random.Random(6), []

    def make_text() -> str | None:
        fragments = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "#", "007"]
        return "".join(rng.choices(fragments, k=rng.randrange(5))) or None

    for file_index in range(40):
        content = io.StringIO(newline="")
        content.write(
            rng.choice(["", BYTE_ORDER_MARK]) + CROP_HEADER + rng.choice(["\n", "\r\n"])
        )
        for _ in range(rng.randrange(30)):
            value = rng.choice([None, 1e-9, 12.5])
            record = (
                make_text(),
                2**40,
                make_text(),
                make_text(),
                make_text(),
                None,
                2025,
                make_text(),
                value,
                make_text(),
                make_text(),
                make_text(),
            )
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            line_ending = rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            csv.writer(content, quoting=quoting, lineterminator=line_ending).writerow(
                record
            )
            expected.append((f"{file_index}.csv", *record))
        (folder / f"{file_index}.csv").write_bytes(content.getvalue().encode())
    assert Counter(
        load_crop_files(spark, str(folder), output_dir).collect()
    ) == Counter(expected)
    assert CsvLoader(spark, output_dir).quarantine.read().isEmpty()


def test_malformed_crop_records_are_quarantined(spark, folder, output_dir):
    reason_by_record = {
        "C,1,04,Yield,Tea,2025,2025,ha,1.2e3,A,NA,": None,
        "C,1,04,Yield,Tea,2025,FY25,ha,1,A,x,y": "bad_number",
        "C,1,04,Yield,Tea,2025.0,2025,ha,1,A,x,y": "bad_number",
        "C,1,04,Yield,Tea,2025,3000000000,ha,1,A,x,y": "bad_number",
        'C,1,04,Yield,Tea,2025,2025,ha,"1,250",A,x,y': "bad_number",
        "C,1,04,Yield,Tea,2025,2025,ha,1,A,x,y,": "field_count",
        "C,1,04,Yield,Tea,2025,2025,ha,1,A,x": "field_count",
    }
    (folder / "crops.csv").write_text("\n".join([CROP_HEADER, *reason_by_record]))
    accepted = load_crop_files(spark, str(folder), output_dir).collect()
    assert accepted == [
        (
            "crops.csv",
            "C",
            1,
            "04",
            "Yield",
            "Tea",
            2025,
            2025,
            "ha",
            1200,
            "A",
            None,
            None,
        )
    ]
    rejected = CsvLoader(spark, output_dir).quarantine.read().collect()
    expected = {raw: reason for raw, reason in reason_by_record.items() if reason}
    assert {row.raw.strip(): row.reason for row in rejected} == expected


@pytest.mark.parametrize("load", [load_station_files, load_crop_files])
def test_load_raises_on_missing_input_directory(spark, tmp_path, output_dir, load):
    with pytest.raises(MissingInputError, match="folder of CSV files not found"):
        load(spark, str(tmp_path / "nowhere"), output_dir)


def test_weather_import_preserves_row_order_and_supports_downstream_queries(
    spark, folder, output_dir
):
    lines = [f"Lamu,2021-01-01,,{tavg},1,2,0.5,nan,NULL" for tavg in range(500)]
    (folder / "weather.csv").write_text(
        "\n".join(["location,time,snow,tavg,tmin,tmax,prcp,wspd,pres", *lines])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    readings = import_weather(session, str(folder / "weather.csv"), output_dir)
    assert sorted(readings.select("row_id", "tavg", "station_id").collect()) == [
        (n, n, "Lamu") for n in range(500)
    ]
    install_east_african_zones(spark, f"{output_dir}/zone_lists.parquet")
    assert zone_climate_summary(spark, output_dir).collect() == [
        ("Coastal", 249.5, 0.5, 250, 1)
    ]


def test_crop_import_matches_columns_by_header_name(spark, folder, output_dir):
    header = (
        '"Domain Code",Area Code (M49),Item Code (CPC),Item,Element,Year,Value,Note'
    )
    content = f'{header}\nC,7,01.1,Tea,Yield,2020,NA,"a\nb"'
    (folder / "crops.csv").write_text(BYTE_ORDER_MARK + content, encoding="utf-8")
    (record,) = import_crops(spark, str(folder), output_dir).collect()
    assert record == (
        0,
        "C",
        7,
        None,
        "Yield",
        "Tea",
        None,
        2020,
        None,
        None,
        None,
        None,
        "a\nb",
    )


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        ("Item,Year\nTea,2020", ValueError, "no column for element, value"),
        (
            "Item,Element,Year,Value\nTea,Yield,FY20,1",
            PySparkException,
            "column Year holds no int: FY20",
        ),
    ],
)
def test_crop_import_raises_on_invalid_csv(
    spark, folder, output_dir, content, error, message
):
    (folder / "crops.csv").write_text(content)
    with pytest.raises(error, match=message):
        import_crops(spark, str(folder), output_dir)
