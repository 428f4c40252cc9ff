from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from halfstar.sources import scratch, store
from halfstar.sources.delimited import (
    read_delimited,
    read_lines,
    read_movies,
    read_ratings,
    write_lines,
)
from tests.support import to_multiset, frame

# All input lines in this file, including the malformed ones, are synthetic test data.


def write_text_file(tmp_path, lines, line_ending="\n") -> str:
    path = tmp_path / "lines.dat"
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_movies_preserves_text_fields(spark, tmp_path, ending):
    cases = {
        "10::Alpha: The Return (1995)::Action|Comedy": (
            10,
            "Alpha: The Return (1995)",
            "Action|Comedy",
        ),
        '30::"Gamma", The ::Épopée ': (30, '"Gamma", The ', "Épopée "),
        "50::Short": (50, "Short", ""),
        "70::A::B::C": (70, "A", "B"),
        "7::A:::B": (7, "A", ":B"),
        "m12::::": (None, "", ""),
        "": (None, "", ""),
    }
    assert read_movies(
        spark, write_text_file(tmp_path, cases, ending)
    ).collect() == list(cases.values())


def test_read_ratings_returns_one_row_per_line(spark, tmp_path):
    cases = {
        "1::10::5::800000000": (1, 10, 5.0, 800000000),
        "x::10::99::1::surplus": (None, 10, 99.0, 1),
        "3.7::20::::2147483648": (3, 20, None, 2147483648),
        "1::2": (1, 2, None, None),
        "": (None, None, None, None),
    }
    assert read_ratings(spark, write_text_file(tmp_path, cases)).collect() == list(
        cases.values()
    )


def test_separator_is_literal(spark, tmp_path):
    df = read_delimited(
        spark,
        write_text_file(tmp_path, ["a.b|.2.5"]),
        {"name": "string", "size": "double"},
        "|.",
    )
    assert df.collect() == [("a.b", 2.5)]


def test_write_and_read_lines_round_trip(spark, tmp_path):
    lines_df = frame(
        spark,
        [("\ufefffirst",), ("",), (" \t",), ("\ufefflater",), ("\0\x85 ",)],
        "raw_line STRING",
    )
    write_lines(lines_df.coalesce(1), f"{tmp_path}/lines")
    assert to_multiset(read_lines(spark, f"{tmp_path}/lines")) == to_multiset(lines_df)


def test_write_table_overwrites_existing_table(spark, tmp_path):
    store.write_table(spark.range(3), str(tmp_path))
    doubled_df = store.read_table(spark, str(tmp_path)).selectExpr("id * 2 AS id")
    assert to_multiset(store.write_table(doubled_df, str(tmp_path))) == to_multiset(
        spark.range(0, 6, 2)
    )
    assert to_multiset(store.read_table(spark, str(tmp_path))) == to_multiset(
        spark.range(0, 6, 2)
    )


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    store.write_table(spark.range(3), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        store.write_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id"),
            str(tmp_path),
        )
    spark.range(50).write.parquet(store.allocate_version_dir(spark, str(tmp_path)))
    assert store.read_table(spark, str(tmp_path)).count() == 3
    store.write_table(spark.range(5), str(tmp_path))
    assert store.read_table(spark, str(tmp_path)).count() == 5
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, f"{tmp_path}/nothing")


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    empty_df = spark.range(0).selectExpr("id", "'a' AS part")
    assert store.write_table(empty_df, str(tmp_path), ["part"]).toArrow().shape == (
        0,
        2,
    )


def test_upserts_are_layered_and_then_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    expected, layer_depths = {}, []
    for changes in ({1: "a", 2: "b"}, {2: None, 3: "c"}, {1: "d"}, {None: "e"}):
        expected |= changes
        store.upsert_table(
            frame(spark, list(changes.items()), "id INT, text STRING"),
            str(tmp_path),
            ["id"],
        )
        assert to_multiset(store.read_table(spark, str(tmp_path))) == dict.fromkeys(
            expected.items(), 1
        )
        layer_depths.append(
            len(
                store.get_latest_version(spark, str(tmp_path)).manifest.get("below", [])
            )
        )
    assert layer_depths == [0, 1, 0, 1]


@pytest.mark.parametrize("keep", [scratch.materialize, scratch.stage])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    stored_df, stats = keep(spark.range(5), total="sum(id)")
    assert (stats, stored_df.count()) == ({"rows": 5, "total": 10}, 5)
    assert set(checkpoint_dir.rglob("part-*")) - files_before


def test_cleanup_preserves_outputs_and_unrelated_files(spark):
    unrelated_file = Path(spark.conf.get("spark.checkpoint.dir"), "foreign.txt")
    unrelated_file.write_text("kept")
    scratch_dir = scratch.new_scratch_path(spark, "test")
    output_dir = scratch.resolve_output_dir(spark, None)
    for path in (scratch_dir, output_dir):
        spark.range(1).write.parquet(path)
    scratch.discard_intermediates(spark)
    assert [
        Path(path).exists() for path in (scratch_dir, output_dir, unrelated_file)
    ] == [False, True, True]


def test_cluster_requires_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(stub_session)


def test_only_staged_dataframes_can_be_discarded(spark, tmp_path):
    staged_df = scratch.stage(spark.range(3)).frame
    (fs, file_path), table_df = store.locate(
        spark, staged_df.inputFiles()[0]
    ), store.write_table(staged_df, str(tmp_path))
    scratch.discard(staged_df)
    assert not fs.exists(file_path.getParent())
    with pytest.raises(KeyError):
        scratch.discard(table_df)
    assert table_df.count() == 3
