import os
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyloom.plans import extracts
from tallyloom.sources import bucket, uploads
from tallyloom.sources.files import list_files
from tallyloom.storage import Workspace, exists
from tallyloom.tables import BUCKET_OBJECTS
from tests import plain_loader
from tests.odd_tables import HEADERS, order_lines_to_csv
from tests.support import add_file, assert_same_rows, make_order_line


@pytest.mark.parametrize(
    ("job", "extension"),
    [(extracts.scan_csv_objects, "csv"), (extracts.scan_workbooks, "xlsx")],
)
def test_scans_return_all_cells_and_log_unreadable_files(
    spark, data_dir, caplog, job, extension
):
    files = [
        file[1:]
        for file in plain_loader.read_bucket_files(data_dir)
        if file[1]["extension"] == extension
    ]
    expected = [
        {
            "object_seq": file_status["object_seq"],
            "row_no": row_no,
            "col_no": n + 1,
            "header": header[n],
            "cell": cell,
        }
        for file_status, header, rows in files
        for row_no, cells in rows.items()
        for n, cell in enumerate(cells)
        if cell
    ]
    assert_same_rows(job(spark, data_dir), expected)
    unreadable_count = sum(
        file_status["status"] == "unreadable" for file_status, _, _ in files
    )
    assert f"Unreadable {extension} files: {unreadable_count}," in caplog.text


def test_every_object_gets_a_status(spark, data_dir):
    expected = [
        file_status for _, file_status, _, _ in plain_loader.read_bucket_files(data_dir)
    ]
    assert {file_status["status"] for file_status in expected} == {
        "ok",
        "unsupported",
        "unreadable",
        "missing_columns",
    }
    assert_same_rows(extracts.bucket_object_status(spark, data_dir), expected)


def test_bucket_files_are_mapped_to_common_schema(spark, data_dir):
    expected = [line for _, line in plain_loader.read_bucket_lines(data_dir)]
    assert_same_rows(extracts.map_extract_columns(spark, data_dir), expected)


def test_sheet_records_are_mapped_to_common_schema(spark, data_dir):
    assert_same_rows(
        extracts.scan_sheet_records(spark, data_dir),
        list(plain_loader.read_sheet_lines(data_dir)),
    )


def test_multipart_file_keeps_all_rows_and_has_one_status(spark, tmp_path):
    row_count = 2 * bucket.ROWS_PER_PART + 1
    content = order_lines_to_csv(
        *(make_order_line(n, f"A-{n}") for n in range(1, row_count + 1))
    )
    metadata = {"bucket_name": "shop", "file_key": "big.csv"}
    missing_column_content = content.replace(b"Quantity", b"Qty", 1)
    files = enumerate([content, missing_column_content])
    add_file(
        tmp_path,
        BUCKET_OBJECTS,
        [metadata | {"object_seq": n, "file_bytes": data} for n, data in files],
    )

    lines_df = extracts.map_extract_columns(spark, tmp_path)
    assert (
        lines_df.where("order_id = concat('A-', row_no)").distinct().count()
        == lines_df.count()
        == row_count
    )
    assert [
        row.row_count
        for row in extracts.bucket_object_status(spark, tmp_path).collect()
    ] == [row_count] * 2
    errors_df = bucket.extract(BUCKET_OBJECTS.read(spark, tmp_path)).rows.where(
        "problem IS NOT NULL"
    )
    assert [row.problem for row in errors_df.collect()] == ["missing_columns: quantity"]


def test_csv_files_are_read_oldest_first_with_per_file_headers(spark, tmp_path):
    special_chars_name = 'Rack 12" x 4", blue\\\nsecond line'
    reordered_columns = [column for column in reversed(HEADERS) if column != "profit"]
    contents = {
        "z [old] 100%+.csv": b"\xef\xbb\xbf"
        + order_lines_to_csv(
            make_order_line(0, " B-1 "), make_order_line(0, "B-2", profit="")
        ),
        "a new.csv": b"\r\n"
        + order_lines_to_csv(
            make_order_line(0, "B-3", product_name=special_chars_name),
            columns=reordered_columns,
        ),
    }
    for index, (name, content) in enumerate(contents.items()):
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (index * 60,) * 2)

    with Workspace(spark, "test") as workspace:
        lines_df = uploads.read_csv_files(
            list_files(spark, str(tmp_path)), workspace
        ).orderBy("row_seq")
        actual = lines_df.select(
            "row_seq", "file_name", "uploaded_at", "order_id", "product_name", "profit"
        ).collect()
    assert list(map(tuple, actual)) == [
        (1, "z [old] 100%+.csv", datetime(1970, 1, 1), " B-1 ", "Acme Stapler", "1"),
        (2, "z [old] 100%+.csv", datetime(1970, 1, 1), "B-2", "Acme Stapler", None),
        (3, "a new.csv", datetime(1970, 1, 1, 0, 1), "B-3", special_chars_name, "0"),
    ]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (b'A-2,1/5/2026,"never closed\nA-3,1/5/2026', "unclosed quote"),
        (b'A-2,1/5/2026,"cut off', "unclosed quote"),
        (b"A-2" + b"," * (len(HEADERS) - 1) + b'"last cell\r\nA-3', "unclosed quote"),
        (b"A-2,1/5/2026\n" * 3, "mixed line ends"),
        (b"A-2" + b",x" * len(HEADERS), "longer than its header"),
        (b"A-2" + b",x" * (len(HEADERS) - 2) + b",,55", "longer than its header"),
        (b"A-2" + b"," * len(HEADERS), "longer than its header"),
        ("A-2,1/5/2026,Café Mug".encode("latin-1"), "not UTF-8"),
    ],
)
def test_csv_read_fails_on_malformed_record(spark, tmp_path, damage, complaint):
    # The malformed records are synthetic test data.
    (tmp_path / "orders.csv").write_bytes(
        order_lines_to_csv(make_order_line(0, "A-1")) + damage
    )
    with Workspace(spark, "test") as workspace, pytest.raises(
        SparkRuntimeException, match=f"orders.csv .*{complaint}"
    ):
        uploads.read_csv_files(list_files(spark, str(tmp_path)), workspace)


def test_csv_read_accepts_records_with_fewer_fields_than_header(spark, tmp_path):
    records = [
        b'A-2,1/5/2026,"two\nlines"',
        b'A-3,1/5/2026,12" Rack',
        b"",
        b'"A,""4' + b"," * 400 + b'",x',
        b"A-5",
    ]
    (tmp_path / "orders.csv").write_bytes(order_lines_to_csv() + b"\r\n".join(records))
    with Workspace(spark, "test") as workspace:
        assert (
            uploads.read_csv_files(list_files(spark, str(tmp_path)), workspace).count()
            == 4
        )


def test_files_are_decoded_without_shuffle(
    spark, tmp_path, no_broadcasts, monkeypatch, capsys
):
    monkeypatch.setattr("tallyloom.sources.files.FILES_PER_SCAN", 2)
    for n in range(1, 4):
        (tmp_path / f"{n} [+%].csv").write_bytes(
            order_lines_to_csv(make_order_line(0, f"A-{n}"))
        )
    with Workspace(spark, "test") as workspace:
        extracted_df = bucket.extract_files(
            list_files(spark, str(tmp_path)), workspace
        ).rows
        extracted_df.explain()
        assert " Exchange" not in capsys.readouterr().out
        assert sorted(extracted_df.select("seq", "order_id").collect()) == [
            (1, "A-1"),
            (2, "A-2"),
            (3, "A-3"),
        ]


def test_many_small_files_are_read_in_few_partitions_without_copies_or_per_file_jvm_calls(
    spark, tmp_path, monkeypatch
):
    expected = {f"{('', '_', '.')[n % 3]}{n}.csv": b"x" * (n % 5) for n in range(1500)}
    for name, content in expected.items():
        (tmp_path / name).write_bytes(content)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(args) or send(*args, **kwargs),
    )

    with Workspace(spark, "test") as workspace:
        objects_df = bucket.objects_from_files(
            list_files(spark, str(tmp_path)), workspace
        )
        # Py4J method calls start with "c". Other commands release objects, including those from earlier tests.
        assert sum(command.startswith("c") for command, *_ in calls) < len(expected)
        assert (
            objects_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        )
        assert not exists(spark, workspace.location)
        actual = [
            (row.file_key.rpartition("/")[2], row.file_bytes)
            for row in objects_df.collect()
        ]
    assert sorted(actual) == sorted(expected.items())


def test_local_and_hadoop_filesystems_return_same_files(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("tallyloom.sources.files.FILES_PER_SCAN", 2)
    names = [
        "1 [+%].csv",
        "_2.csv",
        ".3.csv",
        "_inner/5.csv",
        "empty.csv",
        "_SUCCESS",
        "_temporary/4.csv",
    ]
    for index, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"" if name == "empty.csv" else name.encode())
        os.utime(
            tmp_path / name, ns=(1_700_000_000_000_999_999 + index * 1_000_000,) * 2
        )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drops.link./in", tmp_path.as_uri()
    )

    def collect_objects(location: str) -> list[tuple]:
        with Workspace(spark, "test") as workspace:
            objects_df = bucket.objects_from_files(
                list_files(spark, location), workspace
            )
            objects_df.explain()
            assert " Exchange" not in capsys.readouterr().out
            return sorted(
                objects_df.select("object_seq", "modified_at", "file_bytes").collect()
            )

    local_objects = collect_objects(str(tmp_path))
    assert [row.file_bytes.decode() for row in local_objects] == [*names[:4], ""]
    assert local_objects == collect_objects("viewfs://drops/in")
