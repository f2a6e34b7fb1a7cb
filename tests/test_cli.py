"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from fieldcast.cli import discover_jobs, build_parser, main
from tests.helpers import assert_same_rows, run_reference_query


def test_help_lists_every_job_with_description():
    usage = build_parser().format_help()
    assert all(name in usage and job.__doc__ for name, job in discover_jobs().items())


@pytest.mark.usefixtures("spark")
def test_result_option_writes_parquet_output(sample_dir, tmp_path):
    main(
        [
            "zone_climate_summary",
            "--data-dir",
            sample_dir,
            "--result",
            str(tmp_path / "zones"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "zones"),
        run_reference_query(sample_dir, "zone_climate_summary"),
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="input table crop_records not found"):
        main(["crop_insights_report", "--data-dir", str(tmp_path)])
