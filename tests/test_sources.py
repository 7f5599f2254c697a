"""Tests for reading delimited files. All malformed lines are synthetic test data."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.errors import MissingTableError
from tallyhouse.plans.calendar import build_calendar
from tallyhouse.runtime import small_table
from tallyhouse.sinks.versions import read_table
from tallyhouse.sources.bank import BankTables
from tallyhouse.sources.delimited import WRITE_OPTIONS, parse_field, split_fields
from tallyhouse.sources.folder import load_compressed, load_file, load_folder
from tallyhouse.sources.ingest import TransactionFiles
from tallyhouse.sources.schemas import CARD
from tests import support
from tests.banks import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows


def create_source_dir(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(exist_ok=True, parents=True)
        (root / name).write_bytes(text.encode())
    return str(root)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text(' ;"?aé\\', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=40,
    )
)
def test_field_parsing_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
    lines_df = small_table(
        spark, enumerate(buffer.getvalue().splitlines()), "number int, line string"
    )
    fields_df = lines_df.select(
        "number", F.posexplode(split_fields("line"))
    ).withColumn("col", parse_field("col"))
    assert collect_sorted_rows(fields_df) == [
        (line_number, position, None if field in ("", "?") else field)
        for line_number, record in enumerate(records * 2)
        for position, field in enumerate(record)
    ]


def test_parses_long_field_with_escaped_quotes(spark):
    line_df = small_table(
        spark, [('1;"' + 'a;""' * 50_000 + '";2',)], "line string"
    ).repartition(1)
    fields_df = line_df.select(F.explode(split_fields("line"))).select(
        parse_field("col")
    )
    assert [row[0] for row in fields_df.collect()] == ["1", 'a;"' * 50_000, "2"]


def test_failed_file_is_reported_without_affecting_other_files(spark, tmp_path):
    files = {
        "good.v2.csv": '"id";"a;b"\n1;"x;y"\n\n2\n',
        "long.csv": "id;a\n1;x\n2;y;\n",
        "nothing.csv": "",
        "bare.csv": "id;a\n",
        "UPPER.CSV": "id\n1\n",
        "old.csv.bak": "id\n1\n",
        "inner.csv/deep.csv": "id\n1\n",
    }
    tables = load_folder(spark, create_source_dir(tmp_path, files))
    assert collect_sorted_rows(tables.load_report()) == [
        ("bare", "loaded", 0, 2, "id,a"),
        ("good.v2", "loaded", 2, 2, "id,a;b"),
        ("long", "failed", 0, 0, ""),
        ("nothing", "failed", 0, 0, ""),
    ]
    assert "more fields" in tables.failures()["long"]
    assert "no header" in tables.failures()["nothing"]
    assert tables.get("long").isEmpty()
    assert tables.get("UPPER") is None
    tables.create_views()
    assert collect_sorted_rows(spark.sql("SELECT * FROM `good.v2`")) == [
        (1, "x;y"),
        (2, None),
    ]


def test_single_edge_case_value_determines_inferred_column_type(spark, tmp_path):
    expected_types = {
        '"+7"': "bigint",
        "?": "bigint",
        "9223372036854775808": "double",
        "-.5e3": "double",
        "1.": "double",
        "1,5": "string",
        " 1": "string",
        "NaN": "string",
        "1d": "string",
        "1997-01-05": "string",
    }
    lines = [
        [f"c{i}" for i in range(len(expected_types))] + ["unused"],
        ["1"] * len(expected_types),
        list(expected_types),
    ]
    tables = load_folder(
        spark, create_source_dir(tmp_path, {"t.csv": "\n".join(map(";".join, lines))})
    )
    assert [dtype for _, dtype in tables.get("t").dtypes] == [
        *expected_types.values(),
        "string",
    ]
    assert [row[-1] for row in collect_sorted_rows(tables.schema_report())] == [
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        2,
    ]
    assert collect_sorted_rows(tables.get("t"))[1][:5] == (
        7,
        None,
        2.0**63,
        -500.0,
        1.0,
    )


def test_multi_partition_read_keeps_repeated_header_and_whitespace_line(
    spark, tmp_path
):
    text = "\N{BYTE ORDER MARK}id;n\r\n" + "1;2\r\n" * 500 + "id;n\r\n \r\n"
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        tables = load_folder(
            spark, create_source_dir(tmp_path, {"é [1]+%20.csv": text})
        )
        assert collect_sorted_rows(tables.load_report()) == [
            ("é [1]+%20", "loaded", 502, 2, "id,n")
        ]
        assert collect_sorted_rows(tables.get("é [1]+%20")) == [
            (" ", None),
            *[("1", "2")] * 500,
            ("id", "n"),
        ]


def test_part_files_load_same_rows_as_single_file(spark, tmp_path):
    files = {
        "trans_whole.csv": "trans_id\n1\ntrans_id\n2\n",
        "trans_cut é.csv/part-0": "trans_id\n1\n",
        "trans_cut é.csv/part-1": "trans_id\n2\n",
        "trans_cut é.csv/notes.txt": "3\n",
        "trans_cut é.csv/_SUCCESS": "",
        "trans_headed.csv/_SUCCESS": "",
        "trans_headed.csv/part-0.csv": "",
        "trans_headed.csv/part-1.csv": "trans_id\n1\ntrans_id\n",
        "trans_headed.csv/part-2.csv": "trans_id\n2\n",
    }
    tables = load_folder(spark, create_source_dir(tmp_path, files))
    expected = [("1",), ("2",), ("trans_id",)]
    assert [collect_sorted_rows(tables.get(name)) for name in tables.names()] == [
        expected
    ] * 3
    assert (
        collect_sorted_rows(load_file(spark, f"{tmp_path}/trans_headed.csv"))
        == expected
    )
    bad_lines_df = TransactionFiles(spark, str(tmp_path)).bad_lines().drop("file_name")
    assert collect_sorted_rows(bad_lines_df) == [("trans_id", "bad_number", 1)] * 3


def test_loads_special_file_names_and_skips_subdirectories(spark, tmp_path):
    names = [".hidden", "_x", "trans 12:00", "trans"]
    files = {f"{name}.csv": f"trans_id\n{index}\n" for index, name in enumerate(names)}
    source_dir = create_source_dir(
        tmp_path / "in", files | {"trans_old.csv/part-1.csv": "trans_id\n9\n"}
    )
    tables = load_folder(spark, source_dir)
    assert {name: collect_sorted_rows(tables.get(name)) for name in tables.names()} == {
        name: [(index,)] for index, name in enumerate(names)
    }
    accepted_df, _ = TransactionFiles(spark, source_dir).ingest(f"{tmp_path}/out")
    assert collect_sorted_rows(accepted_df.select("file_name", "trans_id")) == [
        ("trans 12:00.csv", 2),
        ("trans.csv", 3),
    ]


def test_loads_compressed_file_with_duplicate_column_names(spark, tmp_path):
    (tmp_path / "fees.csv.gz").write_bytes(gzip.compress(b"fee;fee;Fee\n1;2.5;x\n"))
    df = load_file(spark, f"{tmp_path}/fees.csv.gz")
    assert (df.columns, collect_sorted_rows(df)) == (
        ["fee", "fee.1", "Fee.2"],
        [(1, 2.5, "x")],
    )


def test_load_compressed_assigns_unique_column_names(spark, tmp_path):
    content = "\N{BYTE ORDER MARK}a;a;a.1;a\r\n   \r\n1;x;2.5\r\n2;y;?;z\r\n".encode()
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "two.csv.bz2").write_bytes(bz2.compress(content))
    (tmp_path / "three.csv.gz").write_bytes(content)
    tables = load_compressed(spark, str(tmp_path))
    columns = [
        (1, "a", "bigint", 2, 0),
        (2, "a.2", "string", 2, 0),
        (3, "a.1", "double", 2, 1),
    ]
    columns.append((4, "a.3", "string", 2, 1))
    assert collect_sorted_rows(tables.file_report()) == [
        (file, *row) for file in ("one.csv.gz", "two.csv.bz2") for row in columns
    ]
    assert collect_sorted_rows(tables.get("two").select("a", "`a.3`")) == [
        (1, None),
        (2, "z"),
    ]
    assert list(tables.failures()) == ["three"]


def test_calendar_spans_valid_dates_of_all_loaded_tables(spark, tmp_path):
    files = {
        "fees.csv": 'n;date;x\n1;971230\n2;"+0980102"\n3;980103.0\n4\n',
        "visits.csv": "date\nsoon\n980102\n980102\n980230\n",
        "card.csv": "issued;Date\n990101;990101\n",
        "long.csv": "date\n950101;x\n",
    }
    calendar_df = build_calendar(
        spark, create_source_dir(tmp_path / "in", files), f"{tmp_path}/out"
    )
    coverage = collect_sorted_rows(
        calendar_df.select("date", "source_rows", "source_tables")
    )
    assert coverage == [(971230, 1, 1), (971231, 0, 0), (980101, 0, 0), (980102, 3, 2)]


def test_typed_read_accepts_short_rows_and_header_only_files(spark, tmp_path):
    files = {"loan.csv": "loan_id;amount\n", "card.csv": 'card_id;type\n1\n2;"a;b"\n'}
    bank = BankTables.from_csv(spark, create_source_dir(tmp_path, files))
    assert bank["loan"].isEmpty()
    assert collect_sorted_rows(bank["card"].select("card_id", "type")) == [
        (1, None),
        (2, "a;b"),
    ]


def test_load_file_reads_by_path_and_logs_missing_file(spark, tmp_path, caplog):
    create_source_dir(tmp_path, {"fees.txt": "id;fee\n1;?\n2;0.5\n"})
    assert collect_sorted_rows(load_file(spark, f"{tmp_path}/fees.txt")) == [
        (1, None),
        (2, 0.5),
    ]
    assert load_file(spark, f"{tmp_path}/absent.csv").isEmpty()
    assert "Table absent could not be loaded" in caplog.text


def test_missing_or_empty_directory_yields_empty_results(spark, tmp_path):
    assert load_folder(spark, f"{tmp_path}/absent").load_report().isEmpty()
    assert all(
        df.isEmpty()
        for df in TransactionFiles(spark, str(tmp_path)).ingest(f"{tmp_path}/out")
    )


def test_ingest_matches_columns_by_name_and_quarantines_bad_lines(spark, tmp_path):
    header = "amount;note;trans_id;type"
    bad_lines = {
        "1;x;2;a;b": "too_many_fields",
        "#####;x": "too_few_fields",
        "1,5;x;;a": "bad_number",
        "1;x;9223372036854775808;a": "bad_number",
        "1;x;3.0;a": "bad_number",
        header: "bad_number",
        '1;x;"?";a': "missing_id",
    }
    files = {
        "trans_b.csv": "\n".join(
            [header, '"1.5";x;"1";" a;""b "', "", '?;x;2;""', *bad_lines, "#####;x"]
        ),
        "trans.csv": "trans_id;date\n7;971399\n7;971399\n",
        "trans_no_id.csv": "type\nCREDIT\n",
        "trans_empty.csv": "",
        "loan.csv": "trans_id\n8\n",
    }
    source = TransactionFiles(spark, create_source_dir(tmp_path / "in", files))
    accepted_df, _ = source.ingest(f"{tmp_path}/out")
    assert collect_sorted_rows(
        accepted_df.select("file_name", "trans_id", "date", "type", "amount")
    ) == [
        ("trans.csv", 7, 971399, None, None),
        ("trans.csv", 7, 971399, None, None),
        ("trans_b.csv", 1, None, ' a;"b ', 1.5),
        ("trans_b.csv", 2, None, None, None),
    ]
    expected = [
        ("trans_b.csv", line, reason, 2 if line == "#####;x" else 1)
        for line, reason in bad_lines.items()
    ]
    expected.append(("trans_no_id.csv", "CREDIT", "missing_id", 1))
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/out/quarantine")
    ) == sorted(expected)
    assert collect_sorted_rows(source.bad_lines()) == sorted(expected)


@pytest.mark.parametrize("multiline", [False, True])
def test_typed_read_round_trips_all_values(spark, tmp_path, multiline):
    texts = [None, *EDGE_CASE_TEXTS, *(["a\nb", "a\r\nb"] if multiline else [])]
    cards_df = small_table(
        spark, [(2**63 - 1 - i, None, text, text) for i, text in enumerate(texts)], CARD
    )
    cards_df.write.options(**WRITE_OPTIONS).csv(f"{tmp_path}/card.csv")
    assert collect_sorted_rows(
        BankTables.from_csv(spark, str(tmp_path), multiline=multiline)["card"]
    ) == collect_sorted_rows(cards_df)


def test_typed_read_matches_columns_by_header_name(spark, tmp_path):
    bank = BankTables.from_csv(
        spark,
        create_source_dir(tmp_path, {"district.csv": 'A12;extra;A2;A1\n?;x;"Ash";1\n'}),
    )
    assert collect_sorted_rows(bank["district"].select("a1", "a2", "a3", "a12")) == [
        (1, "Ash", None, None)
    ]


def test_typed_read_raises_on_malformed_number(spark, tmp_path):
    bank = BankTables.from_csv(
        spark, create_source_dir(tmp_path, {"loan.csv": "loan_id;amount\n1;12,5\n"})
    )
    with pytest.raises(Exception, match="amount holds no bigint: 12,5"):
        bank["loan"].collect()


def test_missing_table_error_lists_table_names(spark, tmp_path):
    with pytest.raises(MissingTableError, match="client, disp"):
        BankTables.from_csv(
            spark,
            create_source_dir(tmp_path, {"card.csv": ""}),
            required=("card", "client", "disp"),
        )
    with pytest.raises(MissingTableError, match="loan"):
        BankTables.from_frames({})["loan"]
