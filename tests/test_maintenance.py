import gzip
from pathlib import Path

import pytest
from cardmart.plans.maintenance.layouts import (
    measure_shards,
    shard_balance,
    transaction_flat_export,
)
from cardmart.plans.maintenance.metadata import table_profile
from cardmart.plans.maintenance.sql import TABLE_ROWS_AND_LAST_OPERATIONS
from cardmart.schema import FEED_COLUMNS
from cardmart.sources.frames import literal_frame
from tests.small_bank import make_bank_tables, fact
from tests.support import assert_matches_sql, run_sql, values, write_tables


def count_facts(location) -> int:
    return run_sql(location, "SELECT count(*) AS facts FROM fact_transactions")[0][
        "facts"
    ]


def test_shards_cover_all_rows_and_only_card_layout_is_skewed(spark, data_root):
    location = str(data_root / "sf0.01")
    shards = shard_balance(spark, location).orderBy("shard").collect()
    total_rows = count_facts(location)
    for layout, split_keys in {"trans_id": 0, "card_key": 0, "even": None}.items():
        rows = [row for row in shards if row.layout == layout]
        counts = [row.row_count for row in rows]
        assert [row.shard for row in rows] == list(range(16))
        assert {(row.total_rows, row.split_keys) for row in rows} == {
            (total_rows, split_keys)
        }
        assert sum(counts) == total_rows
        assert [row.next_pair for row in rows] == [
            *map("{} : {}".format, counts, counts[1:]),
            None,
        ]
        assert (counts == pytest.approx([total_rows / 16] * 16, rel=0.2)) == (
            layout != "card_key"
        )


def test_empty_shards_are_reported(spark, empty_bank):
    shards_df = shard_balance(spark, empty_bank, shards=2).where("layout = 'card_key'")
    assert values(shards_df.drop("layout"), "*") == [
        (0, 0, 0, None, 0),
        (1, 0, 0, None, 0),
    ]


def test_detects_key_split_across_shards(spark):
    df = literal_frame(
        spark,
        [("a", 0), ("a", 0), ("a", 1), ("b", 2)],
        {"key": "string", "shard": "int"},
    )
    assert values(measure_shards(df, "key"), "*") == [(0, 2, 1), (1, 1, 1), (2, 1, 0)]


def test_profiles_are_upserted_with_last_operation(
    spark, data_root, awkward_bank, tmp_path
):
    for location in (str(data_root / "sf0.001"), awkward_bank):
        profiles_df = table_profile(spark, location, str(tmp_path))
        assert_matches_sql(
            profiles_df.drop("size_t", "part_distribution"),
            location,
            TABLE_ROWS_AND_LAST_OPERATIONS,
        )
        for name, size, distribution in values(
            profiles_df, "table_name", "size_t", "part_distribution"
        ):
            assert (size, distribution) == (
                Path(location, f"{name}.parquet").stat().st_size,
                None,
            )


def test_profile_discovers_table_by_prefix_and_treats_files_as_shards(spark, tmp_path):
    location = write_tables(tmp_path)
    spark.range(0, 9, 1, 3).where("id > 0").write.parquet(
        f"{location}/dim_extra.parquet"
    )
    profile_df = table_profile(spark, location).where("table_name = 'dim_extra'")
    assert values(profile_df, "count_rows", "part_distribution") == [(8, "2 : 3")]


def test_export_is_gzipped_unless_compression_is_disabled(spark, tmp_path):
    facts = [
        fact(str(n), f"{20 + n % 2}", kind=[None, "", ' a,"b" '][n % 3])
        for n in range(300)
    ]
    location = write_tables(tmp_path / "tables", **make_bank_tables(*facts))
    compressed_df = transaction_flat_export(spark, location, str(tmp_path / "packed"))
    uncompressed_df = transaction_flat_export(
        spark, location, str(tmp_path / "plain"), compression="none"
    )
    assert values(compressed_df, *FEED_COLUMNS) == values(
        uncompressed_df, *FEED_COLUMNS
    )
    assert dict(values(compressed_df, "trans_id", "oper_type")) == {
        row["trans_id"]: row["oper_type"] for row in facts
    }

    gzip_contents = [
        file.read_bytes() for file in (tmp_path / "packed").rglob("*.csv.gz")
    ]
    csv_contents = [file.read_bytes() for file in (tmp_path / "plain").rglob("*.csv")]
    assert sorted(map(gzip.decompress, gzip_contents)) == sorted(csv_contents)
    assert 4 * sum(map(len, gzip_contents)) < sum(map(len, csv_contents))
