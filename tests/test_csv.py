import csv
import io
import random

import pytest

from starloom.plans import bronze, queries
from starloom.sources.csv_files import (
    MissingInputError,
    UnreadableInputError,
    parse_csv,
    read_csv,
    write_csv,
)
from starloom.sources.csv_text import split_records
from starloom.sources.scratch import ScratchDir
from tests.awkward import NAMES
from tests.support import (
    assert_rows_equal,
    create_df,
    rows,
    settings,
    measure_shuffle_bytes,
    read_records,
)


def split(spark, content):
    records = split_records(create_df(spark, "content string", [(content,)]), "content")
    return [(row.fields, row.surplus) for row in records.orderBy("record_no").collect()]


def test_edge_case_strings_round_trip_in_every_column(spark, tmp_path):
    input_rows = [(first, last) for first in NAMES for last in NAMES]
    expected = [(first or "", last or "") for first, last in input_rows]
    assert write_csv(
        create_df(spark, "a string, b string", input_rows), str(tmp_path)
    ) == len(input_rows)
    assert_rows_equal(read_csv(spark, str(tmp_path)), expected)

    stdlib_rows = []
    for part in tmp_path.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["a", "b"]
        stdlib_rows += records
    assert_rows_equal(stdlib_rows, expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_stdlib_csv_output_unchanged(spark, tmp_path, line_end):
    input_rows = [(str(index), name or "") for index, name in enumerate(NAMES)]
    with (tmp_path / "in.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "odd.name"), *input_rows]
        )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.columns == ["id", "odd.name"]
    assert_rows_equal(df, input_rows)


def test_empty_write_overwrites_existing_dataset(spark, tmp_path):
    write_csv(create_df(spark, "a string, b string", [("1", "2")]), str(tmp_path))
    assert write_csv(create_df(spark, "a string, b string", []), str(tmp_path)) == 0
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b"] and df.count() == 0


def test_existing_dataset_survives_failed_write_and_is_backed_up_on_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "orders.csv")
    original_df = create_df(spark, "a string", [("first",)])
    write_csv(original_df, path)
    with pytest.raises(Exception, match="broken"):
        write_csv(original_df.selectExpr("string(raise_error('broken')) AS a"), path)
    assert rows(read_csv(spark, path)) == [("first",)]

    write_csv(create_df(spark, "a string", [("second",)]), path)
    assert rows(read_csv(spark, path)) == [("second",)]
    assert any(
        "first" in part.read_text() for part in tmp_path.glob("*.replaced/*.csv")
    )


def test_empty_fields_can_be_read_as_null(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n,x\n")
    assert rows(read_csv(spark, str(tmp_path), empty_as_null=True)) == [(None, "x")]


def test_header_mismatch_fails_read(spark, tmp_path):
    (tmp_path / "in.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="in.csv"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_missing_input_error_names_file_and_upstream_step(spark, tmp_path):
    with pytest.raises(MissingInputError, match="orders.csv.*extract"):
        read_csv(spark, str(tmp_path / "orders.csv"))


def test_ingested_uploads_match_stdlib_csv_reader(spark, snapshot):
    expected = []
    for file in read_records(snapshot, "csv_files"):
        lines = [
            row
            for row in csv.reader(io.StringIO(file["content"] or "", newline=""))
            if row
        ]
        for record_no, values in enumerate(lines[1:], 1):
            extra_field_count = max(len(values) - len(lines[0]), 0)
            for name, value in zip(lines[0], values + [None] * len(lines[0])):
                lineage = file["file_id"], file["source_file"], record_no
                expected.append((*lineage, name, value, extra_field_count))
    assert_rows_equal(queries.bronze_load_any_header(spark, snapshot), expected)


def test_extra_fields_are_preserved_and_duplicate_header_uses_last_column(spark):
    assert split(spark, "a,b,a\n1,2,3,4,\n5") == [
        ({"a": "3", "b": "2"}, ["4", ""]),
        ({"a": None, "b": None}, []),
    ]


def test_malformed_quoting_does_not_affect_other_records(spark):
    # Synthetic data, deliberately malformed.
    assert split(spark, 'a,b\n5" disk,1\n2,"never closed\n3,4') == [
        ({"a": '5" disk', "b": "1"}, []),
        ({"a": "2", "b": '"never closed'}, []),
        ({"a": "3", "b": "4"}, []),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    value = 'say "hi",\r\n' * 50_000
    assert split(spark, 'a\n"' + value.replace('"', '""') + '"') == [({"a": value}, [])]


def test_upload_ingestion_is_idempotent(spark, warehouse):
    files = create_df(
        spark, "file_id bigint, source_file string, content string", [(1, "x", "a\n1")]
    )
    bronze.land_uploads(warehouse, files)
    bronze.land_uploads(warehouse, files)
    assert warehouse.read(bronze.RAW_UPLOADS).count() == 1


@pytest.mark.parametrize("lines_per_chunk", [2, 1024])
def test_parses_records_across_split_and_chunk_boundaries(
    spark, tmp_path, lines_per_chunk
):
    rng = random.Random(3)
    header = ["id", 'two\r\n"lines"']
    texts = [name or "" for name in NAMES] + ["\n" * 9, "a\n\n,b\r\n" * 60]
    input_rows = [
        [str(index), *rng.choices(texts, k=rng.randrange(4))] for index in range(600)
    ]
    for part in range(2):
        with (tmp_path / f"{part}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            for values in (header, *input_rows[part::2]):
                csv.writer(
                    file, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
                ).writerow(values)
    with ScratchDir(spark) as scratch, settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2k"}
    ):
        files, records = parse_csv(str(tmp_path), scratch, lines_per_chunk)
        assert rows(files.drop("file")) == [(header, 300, None)] * 2
        actual = sorted(
            records.select("values", "surplus").collect(),
            key=lambda row: int(row[0][0]),
        )
    assert actual == [((values + [None])[:2], values[2:]) for values in input_rows]


def test_parsing_does_not_shuffle_file_contents(spark, tmp_path):
    input_df = spark.range(20_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS a"
    )
    path, actual = str(tmp_path / "in.csv"), []
    write_csv(input_df, path)
    assert (
        measure_shuffle_bytes(spark, lambda: actual.extend(rows(read_csv(spark, path))))
        < 100_000
    )
    assert actual == rows(input_df)


def test_malformed_files_are_rejected_entirely(spark, tmp_path):
    # Synthetic data, deliberately malformed.
    cases = {
        b'a\n1\n5" disk\n2\n3\n7" disk\n': "broken_quoting",
        b'a\n1\n"never closed\n2\n3\n': "broken_quoting",
        b'a\n"x"y\n': "broken_quoting",
        b"a,b,a\n1,2,3\n": "repeated_header_name",
        b"a\ncaf\xe9\n": "not_utf8",
        b"\n\r\n": None,
        b"a\nfine": None,
    }
    for index, content in enumerate(cases):
        (tmp_path / f"{index}.csv").write_bytes(content)
    with ScratchDir(spark) as scratch:
        files, records = parse_csv(str(tmp_path), scratch, lines_per_chunk=2)
        assert [
            problem for _, problem in rows(files.select("file", "problem"))
        ] == list(cases.values())
        assert rows(records.select("values")) == [(["fine"],)]
    with pytest.raises(UnreadableInputError):
        read_csv(spark, str(tmp_path))


def test_read_csv_raises_on_extra_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,name\n1,a,EXTRA\n")
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv(spark, str(tmp_path)).collect()
