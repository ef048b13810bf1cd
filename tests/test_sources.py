"""Tests for reading and landing the export. Customer data and edge-case strings are synthetic."""

import csv
import gzip
import random
import zlib
from itertools import product

import pytest

from starloom.model import FEED_COLUMN_NAMES
from starloom.period import Period
from starloom.plans.ingest import load_day, run_scheduled
from starloom.sources import csv_headers, feed_csv
from starloom.sources.feed import (
    FeedError,
    open_feed,
    raw_text_sql,
    read_raw_feed,
    parse_lines,
    with_provenance,
)
from starloom.sources.feed_csv import read_feed_csv, write_feed_csv
from starloom.sources.landing import import_feed, land_feed, read_landed
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Warehouse
from tests.support import make_line, rows_of, write_csv, write_feed

EDGE_CASE_STRINGS = [
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "\\n",
        " padded ",
        "\t",
        "#hash",
        "007",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "\n",
        "end\n\n",
        "ミルカゼ 😀",
        "x" * 20_000,
    ),
    *("\r", "end\r", "\r\n", ' "a" ', '","', "nul\0l", "\ufeffmarked", "next\x85line"),
    *(
        "".join(text)
        for length in (1, 2, 3, 4)
        for text in product('a ,"\\\r\n\0', repeat=length)
    ),
]


@pytest.fixture
def split_files(settings, monkeypatch):
    """Return a function that forces the large-file read path with a given split size."""

    def set_split_size(size: str) -> None:
        settings({"spark.sql.files.maxPartitionBytes": size})
        monkeypatch.setattr(
            feed_csv, "_bytes_for_one_task", lambda spark, export_bytes: 0
        )

    return set_split_size


@pytest.mark.parametrize("huge", [False, True])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_reader_preserves_all_characters(
    spark, tmp_path, split_files, ending, encoding, huge
):
    if huge:
        split_files("40k")
    lines = [
        make_line(1, 1, email=text, channel_campaigns=text)
        for text in EDGE_CASE_STRINGS
    ]
    dialect = {
        "lineterminator": ending,
        "encoding": encoding,
        "quoting": csv.QUOTE_STRINGS,
    }
    feed_df = read_feed_csv(spark, write_csv(tmp_path / "export.csv", lines, **dialect))
    expected = [(n, text, text) for n, text in enumerate(EDGE_CASE_STRINGS, start=1)]
    assert rows_of(feed_df, "line_no", "email", "channel_campaigns") == expected


def test_files_are_read_in_name_order_with_columns_mapped_by_header(spark, tmp_path):
    write_csv(
        tmp_path / "b [2] 50%+.csv",
        [make_line(3, 30), make_line(4, 40)],
        ("note", *FEED_COLUMN_NAMES[::-1]),
    )
    write_csv(tmp_path / "a 1.csv", [make_line(1, 10), make_line(2, 20, brand="NA")])
    write_csv(tmp_path / "c" / "header only.csv", [])
    (tmp_path / "_SUCCESS").touch()
    feed_df = read_feed_csv(spark, str(tmp_path))
    assert rows_of(feed_df, "line_no", "item_id", "sale_id", "brand") == [
        (1, 1, 10, "Norra"),
        (2, 2, 20, None),
        (3, 3, 30, "Norra"),
        (4, 4, 40, "Norra"),
    ]


def test_reads_compressed_files(spark, tmp_path):
    write_csv(tmp_path / "plain.csv", [make_line(7, 1), make_line(8, 1)])
    gzip_path = tmp_path / "export.csv.gz"
    gzip_path.write_bytes(gzip.compress((tmp_path / "plain.csv").read_bytes()))
    assert rows_of(read_feed_csv(spark, str(gzip_path)), "line_no", "item_id") == [
        (1, 7),
        (2, 8),
    ]


def test_line_order_is_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    path = write_csv(tmp_path / "export.csv", [make_line(n, 1) for n in range(1, 801)])
    feed_df = FeedSource(path, "csv-lines").raw(spark)
    assert rows_of(feed_df, "line_no", "item_id") == [(n, n) for n in range(1, 801)]


def test_splits_can_start_inside_multiline_fields(spark, tmp_path, split_files):
    rng = random.Random(8)
    texts_to_quote = [
        "a\n" * 900,
        '"\n' * 500,
        "1,2,3\n" * 400,
        '","\n,"' * 200,
        "\n",
        ",\n,",
        "x",
    ]
    texts = [rng.choice([*texts_to_quote, '32" waist']) for _ in range(40)]
    fields = [
        '"' + text.replace('"', '""') + '"' if text in texts_to_quote else text
        for text in texts
    ]
    header = ",".join(
        ["email", *(name for name in FEED_COLUMN_NAMES if name != "email")]
    )
    path = tmp_path / "export.csv"
    path.write_text(
        "\n".join([header, *(f"{field},7" for field in fields)]), newline=""
    )
    split_files("1k")
    feed_df = read_feed_csv(spark, str(path))
    assert rows_of(feed_df, "line_no", "email") == list(enumerate(texts, start=1))

    path.write_text(f'{header}\n"cut off,7\n', newline="")
    with pytest.raises(FeedError, match="ends inside a quoted cell"):
        read_feed_csv(spark, str(path))


def test_date_filter_preserves_line_numbers(spark, tmp_path):
    days = ["2025-06-15", " 2025-06-16 08:00", "x2025-06-16", "2025-06-16"]
    path = write_csv(
        tmp_path / "export.csv", [make_line("12.0", 1, sale_date=day) for day in days]
    )
    lines_df = FeedSource(path).lines(spark, Period.parse("20250616"))
    assert rows_of(lines_df, "line_no", "item_id") == [(2, 12), (4, 12)]


def test_csv_export_round_trips(spark, awkward_shop, tmp_path):
    feed_df = open_feed(spark, awkward_shop)
    write_feed_csv(feed_df, f"{tmp_path}/export", files=3)
    reloaded_df = read_feed_csv(spark, f"{tmp_path}/export").orderBy("line_no")
    text_exprs = [raw_text_sql(name) for name in FEED_COLUMN_NAMES]
    assert (
        reloaded_df.selectExpr(text_exprs).collect()
        == feed_df.orderBy("line_no").selectExpr(text_exprs).collect()
    )


def test_csv_writer_preserves_all_characters(spark, tmp_path):
    lines = [
        make_line(None, 1, email=text, channel_campaigns=text)
        for text in EDGE_CASE_STRINGS
    ]
    feed_df = read_raw_feed(spark, write_feed(tmp_path / "feed.parquet", lines))
    for index, columns in enumerate([FEED_COLUMN_NAMES, FEED_COLUMN_NAMES[::-1]]):
        write_feed_csv(feed_df, f"{tmp_path}/export/{index}", 2, columns)
    reloaded_df = read_feed_csv(spark, f"{tmp_path}/export")
    expected = [
        (n, text, text) for n, text in enumerate(EDGE_CASE_STRINGS * 2, start=1)
    ]
    assert rows_of(reloaded_df, "line_no", "email", "channel_campaigns") == expected


def test_error_lists_missing_columns(spark, tmp_path):
    write_csv(tmp_path / "good.csv", [make_line(1, 1)])
    write_csv(tmp_path / "short.csv", [make_line(2, 2)], FEED_COLUMN_NAMES[:-2])
    with pytest.raises(
        FeedError, match="short.csv lacks the columns channel, channel_campaigns"
    ):
        read_feed_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("multiline", "huge"), [(True, False), (True, True), (False, False)]
)
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_skips_blank_rows_pads_short_rows_and_rejects_long_rows(
    spark, tmp_path, split_files, ending, multiline, huge
):
    if huge:
        split_files("100b")
    path = tmp_path / "export.csv"
    columns = ("note", *FEED_COLUMN_NAMES)
    header = ",".join(columns)
    row = ",".join(str(make_line(1, 1).get(name)) for name in columns)
    path.write_text(
        ending.join([header, row, "", row.removesuffix(",Spring"), "", ""]), newline=""
    )
    feed_df = read_feed_csv(spark, str(path), multiline=multiline)
    assert rows_of(feed_df, "line_no", "channel_campaigns") == [
        (1, "Spring"),
        (2, None),
    ]

    path.write_text(ending.join([header, f"{row}, Summer", row]), newline="")
    with pytest.raises(FeedError, match="more cells than its header"):
        read_feed_csv(spark, str(path), multiline=multiline)


@pytest.fixture(params=["small", "huge", "compressed"])
def export(request, tmp_path, split_files):
    """Return a function that writes CSV text for the small, large or compressed read path."""

    def write_export(text: str) -> str:
        if request.param == "huge":
            split_files("20k")
        is_compressed = request.param == "compressed"
        path = tmp_path / f"{zlib.crc32(text.encode())}.csv{'.gz' * is_compressed}"
        path.write_bytes(
            gzip.compress(text.encode()) if is_compressed else text.encode()
        )
        return str(path)

    return write_export


def build_csv_text(*campaigns: str, ending: str = "\n") -> str:
    """Build CSV text with one row per campaign, written unescaped as the last field."""
    rows = [
        make_line(n, n, channel_campaigns=text)
        for n, text in enumerate(campaigns, start=1)
    ]
    rows = [
        FEED_COLUMN_NAMES,
        *([str(row[name]) for name in FEED_COLUMN_NAMES] for row in rows),
    ]
    return "".join(",".join(row) + ending for row in rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_malformed_quoting_is_rejected_on_all_read_paths(spark, export, ending):
    for later_field in ("Spring", '"Spring"'):
        text = build_csv_text(
            "Spring", '"Spring', "Spring", later_field, "Spring", ending=ending
        )
        with pytest.raises(
            FeedError, match="ends inside a quoted cell, or has text after"
        ):
            read_feed_csv(spark, export(text))


def test_embedded_newline_is_rejected_when_multiline_is_disabled(spark, export):
    with pytest.raises(FeedError, match="ends inside a quoted cell"):
        read_feed_csv(spark, export(build_csv_text('"two\nlines"')), multiline=False)


def test_cr_line_endings_are_supported_on_all_read_paths(spark, export, monkeypatch):
    monkeypatch.setattr(csv_headers, "MAX_HEADER_BYTES", 2_000)
    for copies in (1, 100):
        text = build_csv_text(*["a", '"b\rc"', '"d\ne"'] * copies, ending="\r")
        actual = rows_of(
            read_feed_csv(spark, export(text)), "line_no", "channel_campaigns"
        )
        assert actual == list(enumerate(["a", "b\rc", "d\ne"] * copies, start=1))


def test_header_is_read_in_full_on_all_read_paths(spark, export):
    header, row = build_csv_text("Spring").splitlines()
    feed_df = read_feed_csv(spark, export(f"{'note' * 20_000},{header}\nx,{row}\n"))
    assert rows_of(feed_df, "line_no", "item_id", "channel_campaigns") == [
        (1, 1, "Spring")
    ]
    for text in ("", f'{header},"a\nnote"\n{row},x\n'):
        with pytest.raises(FeedError, match="its first line is no header"):
            read_feed_csv(spark, export(text))


def test_strict_load_of_malformed_file_publishes_nothing(spark, export, tmp_path):
    source = FeedSource(export(build_csv_text("a", '"b', "c")))
    warehouse_dir = f"{tmp_path}/warehouse"
    with pytest.raises(FeedError):
        load_day(spark, "20250616", source, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).versions() == []


def test_unparseable_id_marks_line_invalid(spark, tmp_path):
    source = FeedSource(
        write_csv(tmp_path / "export.csv", [make_line(2, 2), make_line("A-1", "1e30")])
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert (
        str(run_scheduled(spark, "20250616", source, warehouse))
        == "FAILED; bad lines: 1"
    )
    assert (
        str(load_day(spark, "20250616", source, warehouse, "quarantine"))
        == "OK:2; bad lines: 1"
    )
    tables = warehouse.current()
    assert rows_of(tables["fact_sale_item"], "item_id") == [(2,)]
    reasons = [("item_id", "A-1", "unreadable"), ("sale_id", "1e30", "overflow")]
    assert rows_of(tables["quarantine"], "line_no", "reasons") == [(2, reasons)]


def test_parquet_feed_with_missing_column_is_rejected(spark, awkward_shop, tmp_path):
    open_feed(spark, awkward_shop).drop("email").write.parquet(f"{tmp_path}/feed")
    with pytest.raises(FeedError, match="lacks the columns email"):
        FeedSource(f"{tmp_path}/feed", "parquet").lines(spark)


@pytest.mark.parametrize(
    "absent", [["email", "original_price"], ["received_at"], ["sale_id"]]
)
def test_every_parquet_file_is_checked_for_missing_columns(spark, tmp_path, absent):
    feed_dir = tmp_path / "sales_feed.parquet"
    for name in "ac":
        write_feed(
            feed_dir / f"{name}.parquet",
            [make_line(1, None, email=None, original_price=None)],
        )
    assert open_feed(spark, str(tmp_path)).count() == 2
    write_feed(feed_dir / "b.parquet", [make_line(2, 2)], without=absent)
    message = f"b.parquet lacks the columns {', '.join(absent)}."
    with pytest.raises(FeedError, match=message):
        load_day(spark, "20250616", FeedSource(str(feed_dir), "parquet"), str(tmp_path))
    with pytest.raises(FeedError, match=message):
        open_feed(spark, str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).versions() == []


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_custom_date_formats_count_as_undated_unless_configured(spark, tmp_path, kind):
    custom_format_line = make_line(
        2, 2, sale_date="2025/06/16", signup_date=" 02.01.2024"
    )
    lines = [custom_format_line, make_line(3, 3, sale_date="x")]
    path = (write_csv if kind == "csv" else write_feed)(tmp_path / "export", lines)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    report = load_day(spark, "20250616", FeedSource(path, kind), warehouse)
    assert str(report) == "NO_DATA; undated lines in the source: 2"
    source = FeedSource(path, kind, date_formats=("yyyy/MM/dd", "dd.MM.yyyy"))
    report = load_day(spark, "20250616", source, warehouse)
    assert str(report) == "OK:1; undated lines in the source: 1"
    assert rows_of(warehouse.current()["dim_customer"], "string(signup_date)") == [
        ("2024-01-02",)
    ]


@pytest.mark.parametrize("kind", ["csv", "parquet", "landed"])
def test_missing_source_raises_feed_error(spark, tmp_path, kind):
    with pytest.raises(FeedError, match="There is no"):
        FeedSource(f"{tmp_path}/nothing", kind).lines(spark)


def test_repeated_landing_appends_only_missing_lines(spark, awkward_shop, tmp_path):
    feed_df = open_feed(spark, awkward_shop)
    path = str(tmp_path)
    for batch_df in (feed_df.filter("line_no < 700"), feed_df, feed_df):
        land_feed(batch_df, path)
    expected_df = parse_lines(with_provenance(feed_df))
    assert rows_of(read_landed(spark, path).drop("raw")) == rows_of(
        expected_df.drop("raw")
    )

    day_df = FeedSource(path, "landed").lines(spark, Period.parse("20250616"))
    files = rows_of(day_df, "input_file_name()")
    assert files and all("sale_date=2025-06-16" in file for (file,) in files)


@pytest.mark.parametrize("keep", [land_feed, import_feed])
def test_successive_exports_do_not_drop_or_duplicate_lines(spark, tmp_path, keep):
    def ingest_and_get_item_ids(
        filename: str, *item_ids: int, source: str = "exports"
    ) -> list[int]:
        write_csv(
            tmp_path / source / filename,
            [make_line(item_id, 1) for item_id in item_ids],
        )
        keep(read_feed_csv(spark, f"{tmp_path}/{source}"), f"{tmp_path}/kept")
        stored_rows = rows_of(
            spark.read.parquet(f"{tmp_path}/kept"), "line_no", "item_id"
        )
        assert len(dict(stored_rows)) == len(stored_rows)
        return [item_id for _, item_id in stored_rows]

    assert ingest_and_get_item_ids("b.csv", 1, 2, 2) == [1, 2, 2]
    assert ingest_and_get_item_ids("b.csv", 1, 2, 2) == [1, 2, 2]
    assert ingest_and_get_item_ids("a.csv", 8, 1) == [1, 2, 2, 8, 1]
    assert ingest_and_get_item_ids("b.csv", 4, 2, 2, 2) == [1, 2, 2, 8, 1, 4, 2]
    assert ingest_and_get_item_ids("b.csv", 11, 12, source="later") == [
        1,
        2,
        2,
        8,
        1,
        4,
        2,
        11,
        12,
    ]


def test_conflicting_line_number_is_rejected(spark, tmp_path):
    first_path, second_path = (
        write_feed(tmp_path / str(n), [make_line(n, n)]) for n in (1, 2)
    )
    land_feed(read_raw_feed(spark, first_path), f"{tmp_path}/kept")
    with pytest.raises(FeedError, match="Line 1 differs"):
        land_feed(read_raw_feed(spark, second_path), f"{tmp_path}/kept")
    assert rows_of(read_landed(spark, f"{tmp_path}/kept"), "item_id") == [(1,)]


def test_rejected_lines_are_not_duplicated_when_line_numbers_shift(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    source = FeedSource(f"{tmp_path}/exports")
    invalid_line = make_line(2, 2, quantity="0")
    orphan_line = make_line(3, 3, customer_id=None)

    def load_and_count_rejected(filename: str, *lines: dict) -> tuple[int, int]:
        write_csv(tmp_path / "exports" / filename, list(lines))
        load_day(spark, "20250616", source, warehouse, "quarantine")
        tables = warehouse.current()
        return tables["quarantine"].count(), tables["skipped_items"].count()

    assert load_and_count_rejected(
        "b.csv", invalid_line, invalid_line, orphan_line
    ) == (2, 1)
    assert load_and_count_rejected("a.csv", invalid_line, make_line(4, 4)) == (3, 1)
    assert load_and_count_rejected(
        "b.csv", orphan_line, invalid_line, make_line(5, 5, quantity="x")
    ) == (4, 1)
