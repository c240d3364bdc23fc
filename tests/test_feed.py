"""Tests for feed parsing, staging and validation. All records, including the corrupt ones, are synthetic."""

import gzip
from decimal import Decimal

import pytest

from cardmart.functions.validation import is_valid, violations
from cardmart.plans.feed.quality import VALIDATED, batch_admission, feed_quarantine
from cardmart.schema import FEED_LINES, QUARANTINE, STAGED
from cardmart.sources.store import TableStore
from tests.support import (
    HEADER,
    at,
    to_csv_line,
    make_feed_row,
    make_table_df,
    values,
    write_tables,
)

VALID_LINE = to_csv_line(make_feed_row("1", "2025-03-04 10:00:00"))
LOAD_TS = at("2025-03-05 02:00")


def write_file(path, *lines, line_ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        line_ending.join([HEADER, *lines, ""]), encoding="utf-8", newline=""
    )


def test_validation_reports_every_violation(spark):
    cases = [
        ({}, ""),
        ({"amt": None, "oper_type": None, "oper_result": None, "phone": None}, ""),
        ({"patronymic": "", "last_name": "🏦" * 30}, ""),
        ({"amt": Decimal(0)}, "domain:amt"),
        ({"phone": "89000000000"}, "domain:phone"),
        ({"client": "12345678", "card_num": None}, "length:client,null:card_num"),
        ({"oper_result": "x" * 21}, "domain:oper_result,length:oper_result"),
    ]
    staged_df = make_table_df(
        spark,
        STAGED,
        [
            make_feed_row(str(n), "2025-03-04", **overrides)
            for n, (overrides, _) in enumerate(cases)
        ],
    )
    results = staged_df.orderBy("trans_id").select(violations(), is_valid()).collect()
    assert [tuple(row) for row in results] == [
        (reasons, not reasons) for _, reasons in cases
    ]


def test_each_row_is_routed_once_to_validated_or_quarantine(
    spark, awkward_bank, tmp_path
):
    feed_quarantine(spark, awkward_bank, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    output_df = store.read(VALIDATED).unionByName(
        store.read(QUARANTINE).drop("violations")
    )
    assert values(output_df, *STAGED.columns) == values(
        spark.read.parquet(f"{awkward_bank}/stg_data.parquet"), *STAGED.columns
    )


def test_admits_only_fully_valid_batches_with_all_their_rows(spark, tmp_path):
    staged_rows = [
        *[make_feed_row("1", "2025-03-01", "2025-03-02")] * 2,
        *(
            make_feed_row("2", "2025-03-02", "2025-03-03", amt=Decimal(amount))
            for amount in (1, 2)
        ),
        *(
            make_feed_row(trans_id, "2025-03-03", "2025-03-04")
            for trans_id in ("3", None)
        ),
    ]
    batch_admission(
        spark,
        write_tables(tmp_path / "in", stg_data=staged_rows),
        str(tmp_path / "out"),
    )
    assert values(
        TableStore(spark, str(tmp_path / "out")).read(VALIDATED), "trans_id"
    ) == [("1",), ("1",)]
