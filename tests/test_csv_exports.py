"""Tests for reading CSV exports. Files are synthetic; many are intentionally malformed."""

import gzip
import random
from unittest.mock import patch

import pytest

from tallyhouse.plans.landing import land_exports, report_landing
from tallyhouse.schema import LINE_TYPES
from tallyhouse.sources import csv_exports
from tallyhouse.sources.csv_exports import (
    BYTE_ORDER_MARK,
    read_exports,
    scan_exports,
    write_exports,
)
from tallyhouse.sources.dataset import TABLE_TYPES
from tallyhouse.sources.scratch import Scratch
from tests.awkward import csv_record
from tests.support import (
    assert_same_rows,
    create_dataframe,
    line,
    collect_sorted_rows,
    settings,
    collect_column_values,
)

HEADER = csv_record(LINE_TYPES) + "\n"
RECORD = csv_record(line().values()) + "\n"


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


def read(spark, input_dir, **options):
    return read_exports(
        scan_exports(spark.read, str(input_dir)), Scratch(spark), **options
    )


def generate_edge_case_records(num_records):
    rng = random.Random(3)
    tokens = [
        *'",\n\r\\ a#\t\0é',
        '""',
        "\r\n",
        BYTE_ORDER_MARK,
        chr(0xFFFF),
        "\N{LINE SEPARATOR}",
    ]

    def generate_value():
        return rng.choice(
            [None, "plain", "".join(rng.choices(tokens, k=rng.randint(0, 4)))]
        )

    return [{name: generate_value() for name in LINE_TYPES} for _ in range(num_records)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_arbitrary_text_across_input_splits(spark, inbox, ending):
    records = generate_edge_case_records(300)
    text = "".join(
        csv_record(row) + ending for row in [LINE_TYPES, *map(dict.values, records)]
    )
    (inbox / "a.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert (
            scan_exports(spark.read, str(inbox))
            .select("split_start")
            .distinct()
            .count()
            > 10
        )
        exports = read(spark, inbox)
    assert_same_rows(exports.records.drop("file_name"), records)


def test_chunked_write_round_trip_preserves_records(spark, inbox):
    records = generate_edge_case_records(20) + [
        line(BYTE_ORDER_MARK + str(i)) for i in range(6)
    ]
    physical_lines = "\n".join(
        map(csv_record, [LINE_TYPES, *map(dict.values, records)])
    ).split("\n")
    file_name = "ünusual/" * 12
    rows = [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(physical_lines, 1)
    ]
    write_exports(
        create_dataframe(spark, rows[::-1], TABLE_TYPES["export_lines"]),
        f"{inbox}/new",
        4,
    )
    assert_same_rows(
        read(spark, inbox).records, [row | {"file_name": file_name} for row in records]
    )


def test_malformed_files_are_rejected_entirely(spark, inbox):
    valid_csv = HEADER + RECORD
    cases = {
        "sound 1+1%.csv": (valid_csv + RECORD + HEADER, None, 3),
        "header_only.csv": (HEADER, None, 0),
        "no_last_line_feed.csv": (valid_csv.rstrip(), None, 1),
        "odd_header.csv": (BYTE_ORDER_MARK + '"two\nlines",b\n' + RECORD, None, 1),
        "too_few.csv": (valid_csv + RECORD[2:], "wrong_field_count", 0),
        "too_many.csv": (valid_csv + "x," + RECORD, "wrong_field_count", 0),
        "few_and_many.csv": (
            valid_csv + RECORD[2:] + "x," + RECORD,
            "wrong_field_count",
            0,
        ),
        "long_and_short.csv": (valid_csv + '"a\nb",c\n', "wrong_field_count", 0),
        "blank_line.csv": (valid_csv + "\n", "wrong_field_count", 0),
        "cut_off.csv": (valid_csv + RECORD[:-2] + '"open\n', "unclosed_quote", 0),
        "bare_quotes.csv": (valid_csv + 'a""' + RECORD, "stray_quote", 0),
        "text_after_quotes.csv": (valid_csv + '"a"' + RECORD, "stray_quote", 0),
        "inch_mark.csv": (HEADER + '14"' + RECORD * 5, "stray_quote", 0),
    }
    for file_name, (text, _, _) in cases.items():
        (inbox / file_name).write_bytes(text.encode())
    exports = read(spark, inbox)
    assert collect_sorted_rows(exports.files) == sorted(
        (file_name, reason is None, reason, row_count)
        for file_name, (_, reason, row_count) in cases.items()
    )
    assert exports.records.count() == 5


def test_files_are_scanned_once(spark, inbox, capsys):
    original_keep = Scratch.keep

    def explain_and_materialize(scratch, df):
        df.explain()
        return original_keep(scratch, df)

    (inbox / "a.csv").write_text(HEADER + RECORD)
    with patch.object(Scratch, "keep", explain_and_materialize):
        read(spark, inbox).records.explain()
    assert capsys.readouterr().out.count("FileScan text") == 1


def test_raises_when_lines_are_dropped(spark, inbox):
    original_splits = csv_exports._splits
    (inbox / "a.csv").write_text(HEADER + RECORD * 40)
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}),
        patch.object(
            csv_exports,
            "_splits",
            lambda lines_df: original_splits(lines_df).filter("split_no != 2"),
        ),
        pytest.raises(RuntimeError, match="41 lines were read"),
    ):
        read(spark, inbox)


def test_encodings_and_compression(spark, inbox):
    text = HEADER + csv_record(line(city="Åby").values()) + "\n"
    (inbox / "a.csv.gz").write_bytes(gzip.compress(text.encode("latin-1")))
    assert collect_column_values(read(spark, inbox).files, "reason") == ["bad_encoding"]
    assert collect_column_values(
        read(spark, inbox, encoding="ISO-8859-1").records, "city"
    ) == ["Åby"]


def test_landing_rerun_overwrites_table_and_reports_results(warehouse, inbox):
    (inbox / "good.csv").write_text(HEADER + RECORD * 25)
    (inbox / "bad.csv").write_text(HEADER + "1,2\n")
    (inbox / "_june.csv").write_text(HEADER + RECORD)
    (inbox / "empty.csv").touch()
    (inbox / "_SUCCESS").touch()
    land_exports(warehouse, str(inbox))
    assert land_exports(warehouse, str(inbox)).count() == 25

    report = report_landing(warehouse)
    assert collect_sorted_rows(report.refused_files) == [
        ("_june.csv", "hidden_name"),
        ("bad.csv", "wrong_field_count"),
        ("empty.csv", "empty_file"),
    ]
    assert (report.profile["raw_rows"], report.profile["total_sales"]) == (25, 250)
    assert set(report.measure_types.values()) == {"decimal(18,4)"}
    assert len(report.preview) == 20
