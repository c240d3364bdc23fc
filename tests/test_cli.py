from datetime import date

import pytest

from cardmart.cli import main
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.schema import FACT, REPORT, STAGED
from cardmart.sources.tables import open_tables
from tests.support import HEADER, at, to_csv_line, make_feed_row, values, write_tables


@pytest.fixture
def files(tmp_path):
    """Create a feed directory with one batch for a synthetic client whose passport has expired."""
    batch_dir = tmp_path / "files" / "load_ts=2025-03-05"
    batch_dir.mkdir(parents=True)
    line = to_csv_line(
        make_feed_row("1", "2025-03-04 10:00", passport_valid_to=date(2025, 1, 1))
    )
    (batch_dir / "day.csv").write_text(f"{HEADER}\n{line}\n", "utf-8")
    return batch_dir.parent


def test_stage_load_report_and_run(spark, files, tmp_path, capsys):
    staging_path, warehouse_path, output_path = (
        str(tmp_path / name) for name in ("staging", "warehouse", "saved")
    )
    main(["stage", str(files), staging_path, "--repair-dates", "--strict"])
    main(["load", staging_path, warehouse_path])
    main(["report", warehouse_path])
    assert "expired_passport" in capsys.readouterr().out
    assert values(open_tables(spark, warehouse_path).read(REPORT), "fraud_dt") == [
        (at("2025-03-04 10:00"),)
    ]

    main(["show", warehouse_path, "dim_cards"])
    assert "card-1" in capsys.readouterr().out

    main(
        [
            "run",
            "plans.marts.turnover.account_daily_flow",
            warehouse_path,
            "--save",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "account_num", "net_flow") == [
        ("account-1", -100)
    ]


def test_stream_processes_available_files_and_terminates(spark, files, tmp_path):
    main(["stream", str(files), str(tmp_path / "staging"), "--kind", "csv"])
    assert values(
        open_tables(spark, str(tmp_path / "staging")).read(STAGED),
        "trans_id",
        "load_ts",
    ) == [("1", at("2025-03-05"))]


def test_lists_changes_and_withdraws_batch(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    output_path = str(tmp_path / "saved")
    staging_path = write_tables(
        tmp_path / "staging", stg_data=[make_feed_row("1", "2025-03-20")]
    )
    main(["load", staging_path, warehouse.root, "--applied-ts", "2025-03-25"])
    main(["changes", warehouse.root, "--save", output_path])
    assert values(
        spark.read.parquet(output_path)
        .selectExpr("coalesce(start_dt, create_dt)")
        .distinct(),
        "*",
    ) == [
        (None,),
        (at("2025-03-25"),),
    ]
    main(["withdraw", warehouse.root, "2025-03-21 02:00"])
    assert "removed" in capsys.readouterr().out
    main(["load", staging_path, warehouse.root])
    assert warehouse.completed() == [] and warehouse.read_all_periods(FACT).isEmpty()
