"""Test raw file ingestion: chunked reads of large files and reporting of invalid files."""

import tracemalloc
from io import BytesIO
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from quarterbook.schemas import LEDGER_ARCHIVES, LEDGER_FILES, REGISTRY_FILES
from quarterbook.sources import folders
from quarterbook.sources.folders import write_binary_files
from quarterbook.sources.tables import read_table
from tests.builders import LEDGER_HEADER, make_df, make_text_file
from tests.compare import collect_rows


def test_small_files_share_partitions_and_large_files_do_not(
    spark, tmp_path, configure
):
    open_cost_key = "spark.sql.files.openCostInBytes"
    configure(
        {
            open_cost_key: "4m",
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    for i in range(200):
        (tmp_path / f"small_{i}.csv").write_bytes(
            make_text_file(LEDGER_HEADER, "1;EVENTOS;1")
        )
    for i in range(3):
        content = make_text_file(LEDGER_HEADER, *["1;EVENTOS;1"] * 250_000)
        (tmp_path / f"large_{i}.csv").write_bytes(content)

    chunks = folders.FileTree(spark, str(tmp_path)).pieces()
    partition_by_file = dict(
        collect_rows(chunks.selectExpr("source_file", "spark_partition_id()"))
    )
    assert len(partition_by_file) == 203 and len(set(partition_by_file.values())) <= 7
    assert len({partition_by_file[f"large_{i}.csv"] for i in range(3)}) == 3
    assert spark.conf.get(open_cost_key) == "4m"
    assert chunks._jdf.sparkSession().equals(spark._jsparkSession)


def test_write_binary_files_prevents_path_traversal(spark, tmp_path):
    root = tmp_path / "inner" / "tree"
    unsafe_files = make_df(
        spark, LEDGER_FILES, [("../../a.csv", b"1"), ("/b.csv", b"2")]
    )
    write_binary_files(unsafe_files, "file_path", str(root))
    written = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(written) == 2 and all(root in path.parents for path in written)
    with pytest.raises(FileExistsError):
        write_binary_files(unsafe_files, "file_path", str(root))
