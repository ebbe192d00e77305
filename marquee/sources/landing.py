"""Files found in the landing folder: movie CSV exports and saved user API pages.

The landing table holds one row per file (``path, modified_at, content``). Files are spread
over tasks by Spark; each CSV export is decoded and split into records inside its task with
Python's standard ``csv`` module (RFC 4180: doubled quotes, quoted line breaks, CRLF), because
Spark's CSV reader cannot report the raw text of a ragged row or reject a whole file for a
bad encoding. Typing of the parsed text happens afterwards in Spark.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marquee.functions.text import file_name
from marquee.sources.api_pages import is_json_array, parse_user_array, user_fields
from marquee.sources.tables import MOVIE_COLUMNS, MOVIE_SCHEMA

# Text values that mean "no value" in a landed export.
NULL_TOKENS = ("", "NA")

# Parsed records that a task gathers from small files before it hands them on.
ROWS_PER_FRAME = 10_000

PARSED_EXPORT_SCHEMA = StructType(
    [
        StructField("source_path", StringType()),
        StructField("record_no", IntegerType()),
        StructField("status", StringType()),
        StructField("raw", StringType()),
    ]
    + [StructField(c, StringType()) for c in MOVIE_COLUMNS]
)


def is_visible(path: Column) -> Column:
    """False for marker and temporary files, whose names start with '_' or '.'."""
    return ~file_name(path).rlike(r"^[_.]")


def csv_exports(files: DataFrame) -> DataFrame:
    """The landed files that are movie CSV exports."""
    return files.filter(F.col("path").endswith(".csv") & is_visible(F.col("path")))


def json_page_files(files: DataFrame) -> DataFrame:
    """The landed files that are saved user API pages."""
    return files.filter(F.col("path").endswith(".json") & is_visible(F.col("path")))


def split_records(text: str) -> list[str]:
    """Split CSV text into raw records; a line break inside a quoted field stays inside.

    A record ends at a line break where the number of quote characters seen so far is even
    (a doubled quote counts twice, so it never changes the parity). The trailing ``\\r`` of a
    CRLF line end is removed. Blank records are skipped.
    """
    records: list[str] = []
    pending: list[str] = []
    quotes = 0
    for line in text.split("\n"):
        pending.append(line)
        quotes += line.count('"')
        if quotes % 2 == 0:
            record = "\n".join(pending)
            if record.endswith("\r"):
                record = record[:-1]
            if record:
                records.append(record)
            pending, quotes = [], 0
    if pending:
        record = "\n".join(pending)
        if record:
            records.append(record)
    return records


def parse_fields(record: str) -> list[str]:
    """The fields of one record, of any length; none if it breaks the quoting rules, for example
    by a carriage return outside quotes."""
    csv.field_size_limit(sys.maxsize)
    try:
        return next(csv.reader([record]), [])
    except csv.Error:
        return []


def decoded_records(content: bytes | None) -> list[str] | None:
    """The raw records of a landed CSV file, header first; none if it is empty, null if it is not UTF-8."""
    try:
        return split_records(bytes(content or b"").decode("utf-8").removeprefix("\ufeff"))
    except UnicodeDecodeError:
        return None


def parse_export(path: str, content: bytes | None) -> Iterator[dict]:
    """Parse one export file into dicts with ``PARSED_EXPORT_SCHEMA``'s fields.

    Status is ``ok`` for a parsed record, ``ragged`` for a record whose field count differs
    from the header's (kept with its raw text) and ``undecodable`` for a file that is not
    UTF-8 (one row for the whole file).
    """
    records = decoded_records(content)
    if records is None:
        yield {"source_path": path, "record_no": None, "status": "undecodable", "raw": None}
        return
    if not records:
        return
    header = parse_fields(records[0])
    position = {name: i for i, name in enumerate(header)}
    for number, record in enumerate(records[1:], start=1):
        fields = parse_fields(record)
        if len(fields) != len(header):
            yield {"source_path": path, "record_no": number, "status": "ragged", "raw": record}
            continue
        row = {"source_path": path, "record_no": number, "status": "ok", "raw": None}
        for column in MOVIE_COLUMNS:
            i = position.get(column)
            value = fields[i] if i is not None else None
            row[column] = None if value in NULL_TOKENS else value
        yield row


def read_export_fields(files: DataFrame) -> DataFrame:
    """The fields of landed CSV exports with any header: source_path, record_no (0 for the header)
    and ``fields``, as text. Undecodable files and ragged records are left out."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                fields = [parse_fields(record) for record in decoded_records(content) or []]
                kept = [(number, row) for number, row in enumerate(fields) if len(row) == len(fields[0])]
                numbers, rows = zip(*kept) if kept else ((), ())
                yield pd.DataFrame({"source_path": path, "record_no": pd.Series(numbers, dtype="int32"), "fields": pd.Series(rows, dtype=object)})

    schema = "source_path string, record_no int, fields array<string>"
    return csv_exports(files).select("path", "content").mapInPandas(parse, schema)


def _parsed_frame(rows: list[dict]) -> pd.DataFrame:
    # Columns are built one by one so a column with no value stays text, not float.
    columns = {name: pd.Series([r.get(name) for r in rows], dtype=object) for name in PARSED_EXPORT_SCHEMA.fieldNames()}
    columns["record_no"] = pd.Series([r.get("record_no") for r in rows], dtype="Int32")
    return pd.DataFrame(columns)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows: list[dict] = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(parse_export(path, content))
            # Handed on now and then, so a task with many files holds the records of few.
            if len(rows) >= ROWS_PER_FRAME:
                yield _parsed_frame(rows)
                rows = []
        yield _parsed_frame(rows)


def parse_csv_exports(files: DataFrame) -> DataFrame:
    """Parse landed CSV exports into text records with a status, one Python call per batch of
    files. Columns: ``PARSED_EXPORT_SCHEMA``."""
    return csv_exports(files).select("path", "content").mapInPandas(
        _parse_batches, PARSED_EXPORT_SCHEMA
    )


def _utc_timestamp(text: Column) -> Column:
    # Parsed with an explicit zone, so the result does not depend on the session time zone.
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))


def typed_export_rows(parsed: DataFrame, place: tuple[str, ...] = ("source_path",)) -> DataFrame:
    """The ``ok`` records with the catalog's types, after the columns that say where they stood."""
    ok = parsed.filter(F.col("status") == "ok")
    columns = []
    for field in MOVIE_SCHEMA.fields:
        c = F.col(field.name)
        if field.name == "updated_at":
            c = _utc_timestamp(c)
        elif field.dataType != StringType():
            c = c.try_cast(field.dataType)
        columns.append(c.alias(field.name))
    return ok.select(*place, *columns)


def quarantined_exports(parsed: DataFrame) -> DataFrame:
    """Undecodable files and ragged rows: source_path, record_no, status, raw."""
    return parsed.filter(F.col("status") != "ok").select("source_path", "record_no", "status", "raw")


def parse_page_files(files: DataFrame) -> DataFrame:
    """One pass over the saved page files: a row per user object of each file that is a JSON
    array, and a row with ``accepted`` false (and null ``pos``) per file that is not.

    Columns: source_path, accepted, pos, id, name, username, email, city.
    """
    text = F.col("content").cast("string")
    accepted = F.coalesce(is_json_array(text), F.lit(False))
    exploded = json_page_files(files).select(
        F.col("path").alias("source_path"),
        accepted.alias("accepted"),
        F.posexplode_outer(F.when(accepted, parse_user_array(text))).alias("pos", "u"),
    )
    return exploded.select("source_path", "accepted", "pos", *user_fields(F.col("u")))
