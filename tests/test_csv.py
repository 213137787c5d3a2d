"""Test CSV line parsing and file reading. The malformed lines are synthetic test data."""

import gzip
import re
from collections import Counter
from datetime import date
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmill.functions.csv_fields import (
    passes_fast_validation,
    split_fields,
    try_cast_field,
    unquote,
)
from starmill.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DATE,
    INT,
    LOCATIONS,
    TEXT,
    columns,
)
from starmill.sources import archive, csv_files, csv_lines
from starmill.sources.csv_files import (
    with_file_line_numbers,
    read_csv,
    read_delivery,
    read_lines,
)
from starmill.sources.csv_lines import is_data_line, parse_lines
from tests.helpers import final_plan, rows, table

SCHEMA = columns(number=INT, name=TEXT, day=DATE)


def parse(spark, lines):
    numbered_df = table(
        spark,
        list(enumerate(["header", *lines], start=1)),
        "line_no int, line_text string",
    )
    return parse_lines(numbered_df, SCHEMA).orderBy("line_no").collect()


def reference_split_line(line):
    """Split a CSV line into fields character by character, or return None for an unclosed quote."""
    fields = [None]
    in_quotes = False
    after_closing_quote = False
    for character in line:
        if character == '"':
            fields[-1] = (fields[-1] or "") + ('"' if after_closing_quote else "")
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append(None)
        else:
            fields[-1] = (fields[-1] or "") + character
        after_closing_quote = character == '"' and not in_quotes
    return None if in_quotes else fields


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a,"\\', repeat=length)
    ]
    fields = F.transform(split_fields(F.col("line")), unquote)
    split_df = (
        table(spark, [(line,) for line in lines], "line string")
        .repartition(4)
        .select("line", fields)
    )
    assert dict(split_df.collect()) == {
        line: reference_split_line(line) for line in lines
    }


def test_integer_cast_matches_regex_on_all_short_strings(spark):
    texts = [
        "".join(characters)
        for n in range(5)
        for characters in product("07+-. \t\x00\x7f\xa0eL_", repeat=n)
    ]
    cast_df = table(spark, [(text,) for text in texts], "text string").select(
        "text", try_cast_field(F.col("text"), INT)
    )
    expected = {
        text: int(text) if re.fullmatch(" *[+-]?[07]+ *", text) else None
        for text in texts
    }
    assert dict(cast_df.collect()) == expected


def test_casts_fields_to_schema_by_position(spark):
    expected = {
        "1,a,02/03/2020": (1, "a", date(2020, 3, 2)),
        ' +07 , a ," 2020-03-02 "': (7, " a ", date(2020, 3, 2)),
        ",,": (None, None, None),
        '"-2147483648","",29/02/2024': (-(2**31), "", date(2024, 2, 29)),
        '1,"x, ""y""",0001-01-01': (1, 'x, "y"', date(1, 1, 1)),
        "1,NULL,": (1, "NULL", None),
        f"1,{'😀' * 50},": (1, "😀" * 50, None),
    }
    parsed_rows = parse(spark, expected)
    assert [(row.number, row.name, row.day) for row in parsed_rows] == list(
        expected.values()
    )
    assert {row.reason for row in parsed_rows} == {None}


def test_malformed_line_reports_first_applicable_reason(spark):
    bad_integers = ['""', " ", "1.0", "1e3", "\t1", "1\n", "2147483648", "- 1", "١"]
    bad_dates = [
        '""',
        "30/02/2020",
        "12/31/2020",
        "1/2/2020",
        "2020-3-2",
        "2020-03-02T00",
        "0000-01-01",
        "20200302",
    ]
    expected = {
        'x,"open': ("open_quote", None),
        "": ("field_count", None),
        "1,a,,": ("field_count", None),
        f"x,{'a' * 51},x": ("bad_integer", "number"),
        f"1,{'a' * 50} ,x": ("too_long", "name"),
        '1,"' + 'a,""' * 50_000 + '",': ("too_long", "name"),
        **{f"{text},a,": ("bad_integer", "number") for text in bad_integers},
        **{f"1,a,{text}": ("bad_date", "day") for text in bad_dates},
    }
    assert {
        row.line_text: (row.reason, row.column_name) for row in parse(spark, expected)
    } == expected


def test_fast_validation_accepts_only_simple_valid_lines(spark):
    numbers = ["", "7", "-7", "-", "999999999", "9999999999", "7\n", '""', "٧"]
    names = [
        "",
        "a",
        '"a,b"',
        '"',
        'a"',
        '"a"b"',
        ",",
        "😀" * 50,
        "😀" * 51,
        f'"{"a" * 50}"',
        f'"{"a" * 51}"',
    ]
    dates = [
        "",
        "28/02/2021",
        "29/02/2021",
        "2021-04-31",
        "00/01/2021",
        "01/13/2021",
        "0000-01-01",
        "2021-01-01\n",
    ]
    records = [(2, ",".join(fields)) for fields in product(numbers, names, dates)]
    lines_df = table(spark, records, "line_no int, line_text string")
    accepted_df = parse_lines(
        lines_df.filter(passes_fast_validation(F.col("line_text"), SCHEMA)), SCHEMA
    )
    assert rows(accepted_df.select("reason")) == {(None,): 4 * 5 * 2}


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(-(2**31), 2**31 - 1), st.text(max_size=50), st.dates()),
        min_size=20,
    )
)
def test_records_round_trip_through_csv(spark, records):
    lines = [
        '{},"{}",{}'.format(number, name.replace('"', '""'), day)
        for number, name, day in records
    ]
    assert [(row.number, row.name, row.day) for row in parse(spark, lines)] == records


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
@pytest.mark.parametrize("block_bytes", [700, 2**20])
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, monkeypatch, block_bytes, broadcast_bytes
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_BLOCK_BYTES", broadcast_bytes)
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(1, 501)],
        "a.csv": ["a"],
        "b.csv": ["b", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)

    original_conf = session.conf.getAll
    lines = read_lines(session, {"all": [str(tmp_path)]})["all"]
    assert rows(lines.filter(~is_data_line()).select("line_text")) == Counter(
        [("line 1",), ("a",), ("b",)]
    )
    assert "Exchange" not in final_plan(lines) and session.conf.getAll == original_conf

    lines = with_file_line_numbers(lines).drop("block_start")
    assert rows(
        lines.withColumn("file_name", F.substring_index("file_name", "/", -1))
    ) == Counter(
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )


def test_read_csv_skips_one_header_per_file_and_reports_malformed_line(spark, tmp_path):
    (tmp_path / "one.csv").write_text("﻿CID,CNTRY\nCID,CNTRY\n", encoding="utf-8")
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(b'CID,CNTRY\nQ1,""'))
    assert rows(read_csv(spark, str(tmp_path), BRONZE[LOCATIONS])) == Counter(
        [("CID", "CNTRY"), ("Q1", "")]
    )

    (tmp_path / "three.csv").write_text("CID,CNTRY\nQ2,DE\n\nQ3,DE\n")
    with pytest.raises(PySparkException, match="three.csv, line 3: field_count"):
        read_csv(spark, str(tmp_path), BRONZE[LOCATIONS]).count()


def test_multi_line_mode_reads_quoted_line_breaks(either_spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        '"C\nID",CNTRY\nQ1,"two\nlines"\n"Q\n\n2","a ""b""\nc"\nQ3,"DE"\n'
    )
    (tmp_path / "two.csv").write_text('CID,CNTRY\nQ4,"\n"')
    expected = [
        ("Q1", "two\nlines"),
        ("Q\n\n2", 'a "b"\nc'),
        ("Q3", "DE"),
        ("Q4", "\n"),
    ]
    assert rows(
        read_csv(either_spark, str(tmp_path), BRONZE[LOCATIONS], multi_line=True)
    ) == Counter(expected)

    (tmp_path / "three.csv").write_text('CID,CNTRY\nQ5,"never closed\nQ6,DE\n')
    with pytest.raises(PySparkException, match="three.csv, line 2: open_quote"):
        read_csv(
            either_spark, str(tmp_path), BRONZE[LOCATIONS], multi_line=True
        ).count()


@pytest.mark.parametrize("max_record_bytes", [100, 2**20])
def test_oversized_multi_line_record_produces_single_error(
    spark, tmp_path, monkeypatch, max_record_bytes
):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", max_record_bytes)
    (tmp_path / "one.csv").write_bytes(
        b'CID,CNTRY\r\nQ1,"' + b"Q,DE\n" * 1100 + b'"\r\nQ2,"a\r\nb\rc"\r\n'
    )
    parsed_df = parse_lines(
        read_lines(spark, {"all": [str(tmp_path)]}, multi_line=True)["all"],
        BRONZE[LOCATIONS],
    )
    assert rows(parsed_df.select("line_no", "reason", "cntry")) == {
        (2, "too_long", None): 1,
        (1103, None, "a\r\nb\rc"): 1,
    }


def test_cr_only_line_endings_raise_instead_of_returning_no_rows(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b"CID,CNTRY\rQ1,DE\rQ2,DE\r")
    with pytest.raises(PySparkException, match="field_count"):
        read_csv(spark, str(tmp_path), BRONZE[LOCATIONS]).count()


def test_discovers_source_files_in_both_directory_layouts(spark, tmp_path):
    delivery_dir = tmp_path / "may [final]"
    for name in (
        "source_erp/LOC_A101.csv",
        "crm/cust_info_1.csv",
        "crm/cust_info_2.csv",
        "erp_px_cat_g1v2/a/b.txt",
    ):
        (delivery_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / name).write_text("header\n")
    (delivery_dir / "crm" / "readme.txt").write_text("not a source\n")
    (delivery_dir / "crm" / "cust_info_1.csv.bak").write_text("a backup\n")
    line_counts = {
        name: lines_df.count()
        for name, lines_df in read_delivery(spark, str(delivery_dir)).items()
    }
    assert line_counts == {CUSTOMERS: 2, LOCATIONS: 1, CATEGORIES: 1}


def test_unpack_extracts_preserves_data_lines_across_partitions(spark, awkward_source):
    archive_df = archive.read_archive(spark, awkward_source).repartition(5)
    extract_date = date(2024, 2, 1)
    unpacked = read_delivery(spark, archive.unpack_extracts(archive_df)[extract_date])
    archived = archive.extract_delivery(archive_df, extract_date)
    for name in BRONZE:
        actual, expected = (
            rows(tables[name].filter(is_data_line()).select("line_text"))
            for tables in (unpacked, archived)
        )
        assert actual == expected
