"""Helpers for building small input tables and comparing results."""

import os
import time
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from fieldcast.cli import discover_jobs
from fieldcast.operators.small import create_local_df
from fieldcast.plans import sql
from fieldcast.sources import storage
from fieldcast.sources.outputs import get_latest_run
from fieldcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: float) -> datetime:
    return datetime(2021, 1, 1) + timedelta(days=offset)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def make_spark_df(spark, name: str, rows: Iterable[dict]):
    return create_local_df(
        spark,
        [row.values() for row in make_arrow_table(name, rows).to_pylist()],
        SCHEMAS[name],
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as a directory of Parquet files. Omitted tables are empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def add_file(
    folder: Path | str, name: str, rows: list[dict], days_old: int = 0
) -> None:
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)
    os.utime(path, (time.time() - timedelta(days=days_old).total_seconds(),) * 2)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return query_duckdb(data_dir, sql.build_statement(query_name))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        while pa.types.is_list(actual_col.type):
            assert (
                actual_col.value_lengths().to_pylist()
                == expected_col.value_lengths().to_pylist()
            ), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def run_jobs(
    spark, job_names: Iterable[str], data_dir: str, output_root: Path | None = None
) -> dict[str, Future]:
    """Run jobs concurrently, which is much faster on small inputs. Each future holds a job's result or exception."""
    jobs = discover_jobs()

    def run_job(name: str) -> pa.Table:
        writes_output = output_root and "output_dir" in jobs[name].__annotations__
        return jobs[name](
            spark,
            data_dir,
            **({"output_dir": str(output_root / name)} if writes_output else {}),
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def build_dense_design_matrix(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the crop samples and their features in pandas, with the encoding fitted on all but the latest year."""
    samples = (
        run_reference_query(data_dir, "yield_modelling_table")
        .to_pandas()
        .dropna(subset="log_area")
    )
    samples["is_train"] = samples.year < samples.year.max()
    train = samples[samples.is_train]
    features = {
        name: (samples[name] - train[name].mean()) / train[name].std(ddof=0)
        for name in ("log_area", "years_since_start")
    }
    for name in ("crop_category", "item"):
        features |= {
            f"{name}_{value}": (samples[name] == value) * 1.0
            for value in sorted(set(train[name]))
        }
    samples = samples.set_index(["area_code", "item", "year"])
    return (
        samples.sort_index(),
        pd.DataFrame(features).set_axis(samples.index).sort_index(),
    )


def read_report(spark, output_dir: Path, report_name: str) -> pd.DataFrame:
    (report_path,) = Path(get_latest_run(spark, output_dir).folder).glob(
        f"reports/{report_name}/*.csv"
    )
    return pd.read_csv(report_path)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table_root: Path | str):
    """Return a context manager that fails writes to the table after the files are written but before the commit."""
    create_marker = storage.create_marker

    def create_marker_or_crash(spark, path: str) -> None:
        if path.startswith(f"{table_root}/"):
            raise SimulatedCrash
        create_marker(spark, path)

    return patch.object(storage, "create_marker", create_marker_or_crash)
