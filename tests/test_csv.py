import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from flatlens.errors import BadInputError, MissingInputError
from flatlens.frames import create_small_dataframe
from flatlens.jobs.clean import clean_layer_build
from flatlens.jobs.ingest import csv_inferred_scan, csv_listing_ingest
from flatlens.operators import csv_lines
from flatlens.sources import csv_files
from flatlens.sources.csv_records import read_records
from flatlens.sources.raw import read_source
from flatlens.sources.schemas import SOURCE_COLUMNS
from flatlens.sources.warehouse import Warehouse
from tests.building import override_spark_conf, make_source_df, write_sources
from tests.comparing import assert_same_rows

# Synthetic test data: strings that tend to break CSV writers and readers.
EDGE_CASE_TEXTS = [
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '",',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "mac\rlines",
    "\n",
    "#comment",
    "tab\t",
    "nul\0byte",
    "﻿mark",
    "Дом 🏠",
    "complex_name",
    "na",
    "x" * 100_000,
]


def test_csv_source_matches_parquet_source(spark, small_dir, tmp_path):
    rentals_pdf = pq.read_table(f"{small_dir}/rentals.parquet").to_pandas()
    rentals_pdf[rentals_pdf.columns[::-1]].to_csv(
        tmp_path / "rentals.csv",
        index=False,
        lineterminator="\r\n",
        encoding="utf-8-sig",
    )
    actual_df, expected_df = (
        read_source(spark, folder, "rentals") for folder in (str(tmp_path), small_dir)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect(), tolerance=0)


@pytest.mark.parametrize("width", [1, 3])
def test_multiline_csv_is_read_in_parallel(spark, tmp_path, width):
    texts = [*EDGE_CASE_TEXTS[:-1], "\n\n", ",\n,", '\n"\n', "ends\n", "\nstarts"]
    rows = [tuple(random.Random(seed).choices(texts, k=width)) for seed in range(1500)]
    with (tmp_path / "t.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(
            file, quoting=csv.QUOTE_ALL if width == 1 else csv.QUOTE_MINIMAL
        ).writerows(["abc"[:width], *rows])
    with override_spark_conf(
        spark, {"spark.sql.files.maxPartitionBytes": 3000 * width}
    ):
        assert len(read_records(spark, {"t": str(tmp_path / "t.csv")}).inputFiles()) > 4
        assert_same_rows(
            csv_files.read_csv(spark, str(tmp_path / "t.csv")).collect(), rows
        )


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(BadInputError, match="same well-formed header"):
        csv_files.read_csv(spark, str(tmp_path))


def test_report_preserves_null_like_strings(spark):
    rows = [("NA", 1), ("None", 2), ("null", 3), (None, 4)]
    report_df = Warehouse(spark).reports.store(
        "names", create_small_dataframe(spark, rows, "district string, listings long")
    )
    assert_same_rows(report_df.collect(), rows)


def test_csv_scan_without_schema_infers_narrowest_types(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'price,area m.2,lift,,Price\nNA,1,True,,007\n-5,2.5,false,N/A,"x\ny"\nshort\n'
    )
    (tmp_path / "Odd name.csv").write_text("line_id\n4\n")
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    values_df = csv_inferred_scan(spark, str(tmp_path), warehouse.folder)
    assert values_df.where("dataset = 'Odd name'").first()[2:] == (
        1,
        "line_id",
        "bigint",
        4,
        None,
        None,
        None,
    )
    inferred_df = warehouse.inferred.read("t").drop("line_id")
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "double",
        "string",
    ]
    assert_same_rows(
        inferred_df.collect(),
        [(None, 1.0, True, None, "007"), (-5, 2.5, False, None, "x\ny")],
    )
    assert warehouse.quarantine.read("unloaded_lines").first()[3:] == (
        5,
        "short",
        "wrong_field_count",
    )


def test_errors_name_missing_sources_and_columns(spark, tmp_path):
    (tmp_path / "metro_stations.csv").write_text(
        "station_name,line,lat,lon\nQuay,Red,1,2\n"
    )
    with pytest.raises(MissingInputError, match="rentals is absent"):
        read_source(spark, str(tmp_path), "rentals")
    with pytest.raises(MissingInputError, match="year_opened, to_center_km"):
        read_source(spark, str(tmp_path), "metro_stations")


def make_rental_line(**fields):
    return ",".join(fields.get(name, "") for name in SOURCE_COLUMNS["rentals"])


def make_line_records(texts, dataset="rentals", first_id=1):
    numbered_lines = enumerate(texts, 1)
    return [
        {
            "line_id": first_id + line_no,
            "dataset": dataset,
            "file_name": "f",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in numbered_lines
    ]


def test_every_line_is_loaded_skipped_or_quarantined(spark, tmp_path):
    valid_lines = [
        make_rental_line(
            id="R1",
            district='"a, ""b"" \\"',
            floor="-3",
            furnished="TRUE",
            total_area="4.15e1",
        ),
        make_rental_line(
            id=" R2",
            district='"NA"',
            floor='"7"',
            monthly_rent_rub="None",
            total_area="40",
        ),
    ]
    # Synthetic test data: deliberately malformed lines, mapped to their quarantine reasons.
    malformed_lines = {
        make_rental_line(district='"open'): "bad_quotes",
        make_rental_line(district='in"side'): "bad_quotes",
        make_rental_line(district='"shut" early'): "bad_quotes",
        make_rental_line() + ",": "wrong_field_count",
        " ": "wrong_field_count",
        make_rental_line(building_year="1987.0"): "bad_value:building_year",
        make_rental_line(floor=" 3"): "bad_value:floor",
        make_rental_line(floor=str(2**63)): "bad_value:floor",
        make_rental_line(total_area='"41,5"'): "bad_value:total_area",
        make_rental_line(lat="1d"): "bad_value:lat",
        make_rental_line(furnished="yes"): "bad_value:furnished",
    }
    lines = make_line_records(
        ["header", "", None, *valid_lines, *malformed_lines]
    ) + make_line_records(["header", "x"], "garages", 100)
    data_dir = write_sources(tmp_path / "in", listing_csv_lines=lines)
    output_dir = str(tmp_path / "out")
    csv_listing_ingest(spark, data_dir, output_dir)
    loaded_df = csv_listing_ingest(spark, data_dir, output_dir).select(
        "id", "district", "floor", "furnished", "total_area", "amount_rub"
    )
    assert_same_rows(
        loaded_df.collect(),
        [("R1", 'a, "b" \\', -3, True, 41.5, None), (" R2", None, 7, None, 40.0, None)],
    )
    warehouse = Warehouse(spark, output_dir)
    quarantined_df = warehouse.quarantine.read("malformed_lines").select(
        "line_text", "reason"
    )
    assert_same_rows(
        quarantined_df.collect(), [*malformed_lines.items(), ("x", "unknown_dataset")]
    )
    assert read_source(spark, warehouse.raw.folder, "rentals").count() == 2


def parse_csv_line(line):
    return [
        (
            None
            if field in ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
            else field
        )
        for field in next(csv.reader(io.StringIO(line)))
    ]


def infer_field_type(field):
    if field is None:
        return "missing"
    for type_name, convert in (
        ("integer", int),
        ("decimal", float),
        ("boolean", ["true", "false"].index),
    ):
        try:
            convert(field.lower())
        except ValueError:
            continue
        return type_name
    return "text"


def read_data_lines(data_dir):
    for line in pq.read_table(f"{data_dir}/listing_csv_lines.parquet").to_pylist():
        columns = SOURCE_COLUMNS[line["dataset"]]
        if (
            line["line_no"] > 1
            and line["line_text"]
            and len(fields := parse_csv_line(line["line_text"])) == len(columns)
        ):
            yield line, dict(zip(columns, fields))


def test_ingest_matches_stdlib_csv_reader(spark, medium_dir):
    compatible_types = {
        "bigint": {"integer"},
        "double": {"integer", "decimal"},
        "boolean": {"boolean"},
    }
    expected = []
    for line, row in read_data_lines(medium_dir):
        schema = SOURCE_COLUMNS[line["dataset"]]
        if all(
            field is None
            or schema[name] == "string"
            or infer_field_type(field) in compatible_types[schema[name]]
            for name, field in row.items()
        ):
            amount = row.get("price_rub") or row.get("monthly_rent_rub")
            expected.append(
                (
                    line["line_id"],
                    row["metro_station"],
                    row.get("complex_name"),
                    amount and int(amount),
                )
            )
    actual_df = csv_listing_ingest(spark, medium_dir).select(
        "line_id", "metro_station", "complex_name", "amount_rub"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_infer_schema_picks_narrowest_compatible_type(spark):
    texts = [
        'whole,mixed,flag,clash,NA,"h,uge"',
        f"1,1,true,1,,{2**63}",
        '"-2",2.5,FALSE,true,nan,1',
        "short",
        '",,,,,',
    ]
    lines_df = make_source_df(
        spark,
        "listing_csv_lines",
        make_line_records(texts)
        + make_line_records(["", "1"], "headless", 50)
        + make_line_records(["late"], first_id=90),
    )
    inferred_types = (
        csv_lines.infer_schema(lines_df)
        .orderBy("position")
        .select("column", "inferred_type")
        .collect()
    )
    assert dict(inferred_types) == {
        "whole": "bigint",
        "mixed": "double",
        "flag": "boolean",
        "clash": "string",
        "NA": "double",
        "h,uge": "double",
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "rentals.csv").write_text(
        "\n".join(
            [
                "header",
                *(make_rental_line(floor=str(line_no)) for line_no in range(2, 2001)),
                "x",
            ]
        )
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        lines = read_records(
            spark, {"rentals": str(tmp_path / "rentals.csv")}
        ).collect()
        assert csv_listing_ingest(spark, str(tmp_path)).count() == 1999
    assert sorted(row.line_no for row in lines) == list(range(1, 2002))
    assert all(
        row.line_text == make_rental_line(floor=str(row.line_no))
        for row in lines
        if 1 < row.line_no < 2001
    )
