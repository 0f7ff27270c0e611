import csv
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tillwatch.operators.csv_lines import select_valid_rows, parse_lines, rejected_lines
from tillwatch.plans.anomalies import inject_and_shuffle
from tillwatch.schemas import RETURN_PROFILE_SCHEMA
from tillwatch.sources.csv_files import read_csv, write_csv


def parse_csv_lines(spark, lines):
    records = [{"file_name": "export.csv", "line": line} for line in lines]
    return parse_lines(make_df(spark, records, "file_name string, line string"))


def test_valid_lines_are_cast_to_schema_and_preserve_strings(spark):
    leap_day_end = datetime(2024, 2, 29, 23, 59, 59, 123456, UTC)
    assert collect_sorted_tuples(
        select_valid_rows(parse_csv_lines(spark, awkward.VALID_LINES)).drop("file_name")
    ) == [
        *[("T1", 1, "Kettle", "Home", "North", 10.5, "No Return", leap_day_end, 0)] * 2,
        ("T2", -7, 'a, "b"', " Home ", None, -3.0, '"', at(seconds=0.5), 1),
        (
            "T3",
            2**63 - 1,
            "\\",
            "\t",
            " ",
            0.0,
            "null",
            datetime(1969, 12, 31, 23, 59, 59, 0, UTC),
            -(2**31),
        ),
        (None,) * 9,
    ]


def test_rejects_invalid_lines_with_reason_and_skips_header(spark):
    expected = [("", "blank")]
    expected += [(line, "bad_shape") for line in awkward.MALFORMED_LINES]
    expected += [(line, "bad_value") for line in awkward.INVALID_VALUE_LINES]
    assert collect_sorted_tuples(
        rejected_lines(parse_csv_lines(spark, awkward.CSV_FILES["faults.csv"])),
        "line",
        "fault",
    ) == sorted(expected)


def test_large_quoted_field_is_not_truncated(spark):
    name = 'x",' * 100_000
    line = 'T1,1,"' + name.replace('"', '""') + '",,,,,,'
    assert collect_sorted_tuples(
        select_valid_rows(parse_csv_lines(spark, [line])), "product_name"
    ) == [(name,)]


def test_round_trip_preserves_strings_and_timestamps_and_matches_stdlib_reader(
    spark, tmp_path
):
    rng = random.Random(0)
    # Synthetic data: random strings of characters that commonly break CSV parsers.
    fuzz_texts = [
        "".join(rng.choices('a ,"\\\n\r\t#\N{BOM}\0é', k=rng.randrange(1, 6)))
        for _ in range(3000)
    ]
    texts = [None, "x" * 100_000, *awkward.EDGE_CASE_TEXTS, *fuzz_texts]
    records = [
        {"first": text, "time": at(seconds=i / 7), "share": i / 7, "last": text}
        for i, text in enumerate(texts)
    ]
    df = make_df(
        spark, [*records, {}], "first string, time timestamp, share double, last string"
    ).coalesce(1)
    write_csv(df.limit(5), str(tmp_path / "export"))
    write_csv(df, str(tmp_path / "export"))
    assert collect_dicts(
        read_csv(spark, str(tmp_path / "export"), df.schema)
    ) == collect_dicts(df)

    (csv_path,) = (tmp_path / "export").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["last"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in (*texts, None)
        ]


def test_injected_probes_are_shuffled_and_csv_files_preserve_row_order(
    spark, data_dir, tmp_path
):
    shuffled_df = inject_and_shuffle(spark, data_dir, str(tmp_path))
    for is_probe, table in (False, "return_profiles"), (True, "return_profile_probes"):
        subset_df = shuffled_df.filter(shuffled_df.is_probe == is_probe).select(
            RETURN_PROFILE_SCHEMA.names
        )
        assert_same_rows(subset_df, pq.read_table(f"{data_dir}/{table}.parquet"))

    rows_by_position = collect_sorted_tuples(shuffled_df)
    assert [row[0] for row in rows_by_position] == list(
        range(1, len(rows_by_position) + 1)
    )
    assert any(row[-1] for row in rows_by_position[:-20])
    files = sorted((tmp_path / "mixed_profiles").glob("*.csv"))
    assert {file.read_text().splitlines()[0] for file in files} == {
        ",".join(RETURN_PROFILE_SCHEMA.names)
    }
    csv_rows = [
        tuple(row.values())
        for file in files
        for row in collect_dicts(read_csv(spark, str(file), RETURN_PROFILE_SCHEMA))
    ]
    assert csv_rows == [row[1:-1] for row in rows_by_position]
