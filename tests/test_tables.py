"""Test that table writes are atomic, idempotent and non-destructive."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skyledger.schemas import LONG, RAW_WEATHER_SCHEMA, STRING, build_schema
from skyledger.sources import landing
from skyledger.sources.folders import Folder, replace_table, replacing
from skyledger.sources.tables import AppendTable, KeyedTable
from tests.support import create_df, reading, collect_rows, collect_values

COUNTS_SCHEMA = build_schema(city=STRING, readings=LONG)


def create_counts_df(spark, counts_by_city):
    return create_df(
        spark,
        [{"city": city, "readings": count} for city, count in counts_by_city.items()],
        COUNTS_SCHEMA,
    )


def content(table):
    pairs = collect_values(table.read(), "city", "readings")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_append_matches_columns_by_name_and_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), RAW_WEATHER_SCHEMA)
    reordered_df = create_df(spark, [reading()]).select(
        *reversed(RAW_WEATHER_SCHEMA.names)
    )
    assert [
        table.append(reordered_df, load_id) for load_id in ("first", "first", None)
    ] == [True, False, True]
    assert collect_rows(table.read()) == [reading()] * 2


def test_uncommitted_load_is_not_visible_to_readers(spark, tmp_path):
    def fail_before_commit(staged_df):
        assert staged_df.count() == 1 and table.read().isEmpty()
        raise OSError("refused")

    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA, fail_before_commit)
    with pytest.raises(OSError, match="refused"):
        table.append(create_counts_df(spark, {"a": 1}))
    assert table.loads() == [] and table.read().isEmpty()


@pytest.mark.parametrize("load_id", ["../outside", "_hidden", "a/b"])
def test_append_rejects_invalid_load_id(spark, tmp_path, load_id):
    with pytest.raises(ValueError, match="load id"):
        AppendTable(spark, str(tmp_path), COUNTS_SCHEMA).append(
            create_counts_df(spark, {}), load_id
        )


def test_keyed_table_returns_latest_write_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, ["city"])
    assert content(table) == {}
    table.upsert(create_counts_df(spark, {"a": 1, "b": 1, None: 1}), "first")
    table.upsert(
        create_counts_df(spark, {"b": 2, None: 2, "c": 0}),
        "second",
        remove_where=F.col("readings") == 0,
    )
    table.remove(create_counts_df(spark, {"a": None}), "third")
    assert not table.upsert(create_counts_df(spark, {"a": 1, "b": 1, None: 1}), "first")
    assert content(table) == {"b": 2, None: 2}
    table.replace(create_counts_df(spark, {"z": 9}), "fourth")
    assert content(table) == {"z": 9}


def test_compaction_merges_into_one_directory_and_preserves_load_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["city"], compact_every=2)
    for i in range(3):
        table.upsert(create_counts_df(spark, {"a": i, f"only {i}": 0}), f"load-{i}")
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 1
    assert content(table) == {"a": 2, "only 0": 0, "only 1": 0, "only 2": 0}
    assert table.has("load-0")


def test_replace_table_backs_up_previous_output(spark, tmp_path):
    path = str(tmp_path / "output")
    replace_table(create_counts_df(spark, {"old": 1}), path)
    assert collect_values(
        replace_table(create_counts_df(spark, {"new": 1}), path), "city"
    ) == ["new"]
    assert list(tmp_path.glob("_replaced-*/output/part-*"))


def test_failed_replacement_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "output")
    replace_table(create_counts_df(spark, {"old": 1}), path)
    with pytest.raises(OSError), replacing(spark, path) as staging_path:
        create_counts_df(spark, {"new": 1}).write.parquet(staging_path)
        raise OSError
    assert collect_values(spark.read.parquet(path), "city") == ["old"]


def test_replace_table_rejects_non_output_directory(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(FileExistsError):
        replace_table(create_counts_df(spark, {}), str(tmp_path))


def test_folder_listing_preserves_special_characters_and_skips_hidden_entries(
    spark, tmp_path
):
    for name in ("a,b", "c d", "{e}", "_staged-1", ".hidden"):
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).names() == ["a,b", "c d", "{e}"]


def test_catalog_table_has_descriptions_and_cannot_be_created_twice(spark, tmp_path):
    table = landing.create_raw_table(spark, "landing", str(tmp_path))
    assert spark.table("landing").isEmpty()
    table.append(create_df(spark, [reading()]))
    assert spark.table("landing").count() == 1
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        landing.create_raw_table(spark, "landing", str(tmp_path))
    assert spark.catalog.getTable("landing").description == landing.TABLE_DESCRIPTION
    assert {
        c.name: c.description for c in spark.catalog.listColumns("landing")
    } == landing.COLUMN_DESCRIPTIONS
    assert collect_rows(landing.scan_raw(spark, "landing")) == [reading()]


def test_superseded_versions_are_unlisted_but_keep_their_load_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.tables._SUPERSEDED_IN_PLACE", 1)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["city"])
    for i in range(6):
        table.replace(create_counts_df(spark, {"a": i}), f"load-{i}")
    assert len(Folder(spark, table.path).names()) == 3 and table.last_load() == "load-5"
    assert not table.replace(create_counts_df(spark, {}), "load-0") and content(
        table
    ) == {"a": 5}
