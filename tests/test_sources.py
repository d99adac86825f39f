import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from aerocohort.plans.live import stream_latest_readings
from aerocohort.plans.stages import cohort_builder
from aerocohort.sources import workspace
from aerocohort.sources.catalog import CatalogTable, TableExistsError
from aerocohort.sources.csv_files import read_csv, read_csv_prefix, write_csv
from aerocohort.sources.files import SharedPath
from aerocohort.sources.stored import BatchTable, KeyedTable, StoredTable, TotalsTable
from aerocohort.sources.workspace import create_small_df
from tests.awkward import NAMES
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "id bigint, text string")


class TestStoredTable:
    def test_failed_write_preserves_existing_rows(self, spark, output, pairs):
        table = StoredTable(spark, output)
        table.replace(pairs((1, "a")))
        failing_df = table.read().withColumn(
            "text", raise_error(lit("lost")).cast("string")
        )
        with pytest.raises(PySparkException, match="lost"):
            table.replace(failing_df)
        assert collect_rows(StoredTable(spark, output).read()) == [(1, "a")]
        table.replace(table.read().withColumn("text", upper("text")))
        assert collect_rows(StoredTable(spark, output).read()) == [(1, "A")]

    def test_missing_table_error_includes_path(self, spark, output):
        with pytest.raises(FileNotFoundError, match="output folder"):
            StoredTable(spark, output).read()

    def test_next_read_completes_interrupted_renames(
        self, spark, output, pairs, monkeypatch
    ):
        table = StoredTable(spark, f"{output}/notes")
        original_move = SharedPath.move_to
        table.replace(pairs((1, "a")))

        def move_then_fail(path, target):
            original_move(path, target)
            raise ConnectionError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(SharedPath, "move_to", move_then_fail)
            table.replace(pairs((2, "b")))
        assert (
            collect_rows(table.read())
            == collect_rows(spark.read.parquet(table.path))
            == [(2, "b")]
        )
        (backup_path,) = Path(output).glob("_replaced/*/notes")
        assert collect_rows(spark.read.parquet(str(backup_path))) == [(1, "a")]

    def test_does_not_overwrite_directory_with_unrelated_files(
        self, spark, tmp_path, pairs
    ):
        (tmp_path / "thesis.txt").write_text("mine")
        with pytest.raises(FileExistsError):
            StoredTable(spark, str(tmp_path)).replace(pairs((1, "a")))
        assert (tmp_path / "thesis.txt").exists()

    def test_keyed_table_upserts_by_key(self, spark, output, pairs):
        table = KeyedTable(spark, output, key=["id"])
        table.add(pairs((1, "a"), (2, "b"), (3, "d")))
        table.add(pairs((2, "e"), (4, "f")))
        table.add(pairs((4, "g"), (3, None)))
        assert_same_rows(table.read(), [(1, "a"), (2, "e"), (3, None), (4, "g")])

    def test_batch_writes_are_idempotent(self, spark, output, pairs):
        table = BatchTable(spark, output)
        for name in "abcab":
            table.add(pairs((1, name)), "abc".index(name), note=name)
        assert (
            sorted(text for _, text in collect_rows(table.read()))
            == table.notes()
            == list("abc")
        )
        assert spark.read.parquet(output).count() == 3

    def test_totals_table_merges_partial_aggregates_across_writes(
        self, spark, output, pairs
    ):
        table = TotalsTable(spark, output, key=["text"], totals={"id": "sum"})
        table.add(pairs((1, "a"), (2, "a"), (4, None)))
        assert_same_rows(table.read(), [("a", 3), (None, 4)])
        table.add(pairs((8, None), (16, "b")))
        table.add(pairs((32, "a"), (None, "b")))
        assert_same_rows(table.read(), [("a", 35), (None, 12), ("b", 16)])


class TestCsv:
    @pytest.mark.parametrize("escape", ['"', "\r"])
    def test_round_trip_preserves_text(self, spark, output, pairs, escape):
        df = pairs(*enumerate(NAMES))
        write_csv(df, output, escape=escape)
        result_df = read_csv(spark, output, df.schema, escape=escape)
        assert_same_rows(result_df, [(i, name or "") for i, name in enumerate(NAMES)])

    def test_output_files_are_readable_by_standard_csv_parser(self, output, pairs):
        write_csv(pairs(*enumerate(NAMES)), output)
        parsed_rows = []
        for path in Path(output).glob("*.csv"):
            with path.open(newline="", encoding="utf-8") as csv_file:
                header, *records = csv.reader(csv_file)
            assert header == ["id", "text"]
            parsed_rows += records
        assert_same_rows(
            parsed_rows, [(str(i), name or "") for i, name in enumerate(NAMES)]
        )

    def test_selects_files_by_prefix_and_suffix(self, spark, output):
        files = {
            "in/q1 +.csv": 'a,b\n NA ,\n\n"x,\ny"\n1,2,\n',
            "in/q2/deep.csv": "a,b\r\n3,4\r\n",
            "in/q3.CSV": "a,b\n5,6\n",
            "in/r4.csv": "a,b\n7,8\n",
            "in/q5.csv": "",
            "in/q6/_tmp/_b.csv": 'a,b\r\n"x\r\ny",9\r\n',
        }
        for name, content in files.items():
            Path(output, name).parent.mkdir(parents=True, exist_ok=True)
            Path(output, name).write_bytes(content.encode())
        records_df, malformed_df = read_csv_prefix(
            spark, output, "in/q", ".csv", ["a", "b"]
        )
        assert_same_rows(
            records_df,
            [
                ("in/q1 +.csv", " NA ", ""),
                ("in/q1 +.csv", "x,\ny", ""),
                ("in/q2/deep.csv", "3", "4"),
                ("in/q6/_tmp/_b.csv", "x\r\ny", "9"),
            ],
        )
        assert collect_rows(malformed_df) == [("in/q1 +.csv", "1,2,")]
        single_file_df = read_csv(
            spark, f"{output}/in/q6/_tmp/_b.csv", "a string, b int"
        )
        assert collect_rows(single_file_df) == [("x\r\ny", 9)]
        assert all(
            Path(output, name).read_bytes() == content.encode()
            for name, content in files.items()
        )
        assert read_csv_prefix(
            spark, output, "out/", ".csv", ["a", "b"]
        ).records.isEmpty()

    def test_reads_compressed_and_hidden_files_but_skips_marker_files(
        self, spark, tmp_path
    ):
        files = {"1.csv.gz": "1", "2.txt": "2", "_3.csv.gz": "3", ".in/4 #%.csv": "4"}
        for name, record in (files | {"_SUCCESS": "5"}).items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            content = f"a\r\n{record}\r\n".encode()
            (tmp_path / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        df = read_csv(spark, str(tmp_path))
        assert df.columns == ["a"]
        assert_same_rows(df, zip("1234"))

    @pytest.mark.parametrize("record", ["3,4,5", "3,4,", '3,4,"",6', "3,4,,", "3,four"])
    def test_malformed_record_raises_instead_of_dropping_fields(
        self, spark, tmp_path, record
    ):
        (tmp_path / "faulty.csv").write_text(f"a,b\n1,2\n{record}\n")
        with pytest.raises(PySparkException, match="in faulty.csv"):
            read_csv(spark, str(tmp_path), "a string, b int").collect()

    def test_reads_from_configured_hadoop_filesystem(self, spark, tmp_path, capsys):
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "a.csv").write_bytes(b'\r\na,b\r\n\r\n1,"x\r\ny\r"\r\n')
        (tmp_path / "in" / "_b.csv").write_bytes(b'a,b\n""\n2,z')
        mount_key = "fs.viewfs.mounttable.results.link./bucket"
        spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        records_df, _ = read_csv_prefix(
            spark, "viewfs://results/bucket", "in/", ".csv", ["a", "b"]
        )
        expected = [
            ("in/a.csv", "1", "x\r\ny\r"),
            ("in/_b.csv", "", ""),
            ("in/_b.csv", "2", "z"),
        ]
        assert_same_rows(records_df, expected)
        read_csv(spark, "viewfs://results/bucket/in", "a string, b string").explain()
        plan = capsys.readouterr().out
        assert plan.count("FileScan csv") == 2 and "Arrow" not in plan


class TestWriteBehaviours:
    def test_catalog_table_write_modes(self, spark, output, pairs):
        table = CatalogTable(spark, output, "trial", "notes")
        table.write(pairs((1, "a")), "fail")
        table.write(pairs((2, "b")), "replace")
        table.write(pairs((2, "b")), "append")
        with pytest.raises(TableExistsError, match="trial.notes"):
            table.write(pairs((3, "c")), "fail")
        with pytest.raises(ValueError, match="merge"):
            table.write(pairs((3, "c")), "merge")
        assert collect_rows(table.read()) == [(2, "b"), (2, "b")]

    def test_failed_replace_preserves_catalog_table(self, spark, output, pairs):
        table = CatalogTable(spark, output, "trial", "kept")
        table.write(pairs((1, "a")), "replace")
        failing_df = table.read().withColumn(
            "text", raise_error(lit("lost")).cast("string")
        )
        with pytest.raises(PySparkException, match="lost"):
            table.write(failing_df, "replace")
        assert collect_rows(table.read()) == [(1, "a")]

    def test_replace_rejects_managed_table_and_preserves_data(
        self, spark, output, pairs
    ):
        pairs((1, "a")).write.saveAsTable("managed_notes")
        table = CatalogTable(spark, output, "default", "managed_notes")
        with pytest.raises(ValueError, match="managed_notes is not external"):
            table.write(pairs((2, "b")), "replace")
        assert collect_rows(table.read()) == [(1, "a")]


class TestWorkspace:
    def test_materialise_writes_to_shared_folder(self, spark, pairs):
        (file,) = workspace.materialise(pairs((1, "a"))).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file

    def test_cluster_requires_configured_shared_folder(self, spark, monkeypatch):
        monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.never.set")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="all executors share"):
            workspace.get_shared_folder(spark)


def test_config_size_does_not_grow_with_hidden_file_count(spark, tmp_path, monkeypatch):
    original_load = type(spark.read).load
    config_sizes = []

    def count_then_load(reader, *args, **options):
        config_sizes.append(len(options) + len(spark.conf.getAll))
        return original_load(reader, *args, **options)

    monkeypatch.setattr(type(spark.read), "load", count_then_load)
    max_config_sizes = []
    for file_count in (1, 40):
        root = tmp_path / f"_$1 +%2F {file_count}"
        paths = [f"in/{i % 3} ä/_[{i}] $1+%2F.csv" for i in range(file_count)]
        for i, path in enumerate(paths):
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_text(f"a\n{i}\n")
        records_df, _ = read_csv_prefix(spark, str(root), "in/", ".csv", ["a"])
        assert_same_rows(records_df, [(path, str(i)) for i, path in enumerate(paths)])
        max_config_sizes.append(max(config_sizes))
    assert max_config_sizes[0] == max_config_sizes[1]
