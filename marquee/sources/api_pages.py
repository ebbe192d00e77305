"""Turning raw responses of the paged users API into user records.

A response row carries ``page_id, url, fetched_at, status, body``. A page is accepted when the
call answered 200 and the body is a JSON array; everything else is rejected with a reason.
The parsing is pure Spark SQL (``json_array_length``, ``from_json``, ``posexplode``): no
Python runs per record. Only :func:`field_inventory`, which can't know the keys, walks the records in
Python.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields kept from each user object. ``id`` is read as text so that both a JSON number
# and a digit string are accepted, then cast to BIGINT.
USER_SCHEMA = "id string, name string, username string, email string, address struct<city:string>"


def json_elements(body: Column) -> Column:
    """The elements of a text that is one complete JSON array, each as text; else null.

    The text is put both into an array, where no other key may follow it, and into an object, where
    no other value may."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    strict = {"allowSingleQuotes": "false"}
    wrapped = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), "a array<string>", strict)
    return F.when(alone, wrapped["a"])


def is_json_array(body: Column) -> Column:
    """True when the text is one complete JSON array (``'[]'`` included)."""
    return json_elements(body).isNotNull()


def rejection_reason(status: Column, body: Column) -> Column:
    """Why a response cannot be loaded, or null when it can."""
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_error"))
        .when(body.isNull() | ~is_json_array(body), F.lit("bad_body"))
    )


def with_rejection_reason(pages: DataFrame) -> DataFrame:
    return pages.withColumn("reason", rejection_reason(F.col("status"), F.col("body")))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """One row per response that cannot be loaded: page_id, url, status, reason."""
    return (
        with_rejection_reason(pages)
        .filter(F.col("reason").isNotNull())
        .select("page_id", "url", "status", "reason")
    )


def parse_user_array(body: Column) -> Column:
    """A struct per element of the array; its fields are null if the element is no object."""
    return F.transform(json_elements(body), lambda element: F.from_json(element, USER_SCHEMA))


def user_fields(element: Column) -> list[Column]:
    """id, name, username, email and the flattened city of one parsed user object."""
    return [
        element["id"].try_cast("bigint").alias("id"),
        element["name"].alias("name"),
        element["username"].alias("username"),
        element["email"].alias("email"),
        element["address"]["city"].alias("city"),
    ]


def user_records(pages: DataFrame) -> DataFrame:
    """One row per user object of every accepted page.

    Columns: page_id, pos (0-based place in the array), fetched_at, id, name, username,
    email, city. Nothing is trimmed, case-folded or deduplicated.
    """
    accepted = pages.filter(
        (F.col("status") == 200) & F.col("body").isNotNull() & is_json_array(F.col("body"))
    )
    exploded = accepted.select(
        "page_id",
        "fetched_at",
        F.posexplode(parse_user_array(F.col("body"))).alias("pos", "u"),
    )
    return exploded.select("page_id", "pos", "fetched_at", *user_fields(F.col("u")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """One pass over the responses giving both outcomes: a row per user object of each
    accepted page, and a row (with null ``pos``) per rejected page or empty array.

    Columns: page_id, url, status, fetched_at, reason (null when accepted), pos, id, name,
    username, email, city. Split it with :func:`records_of` and :func:`rejections_of`;
    materialize it first when both are needed, so the bodies are read and parsed once.
    """
    reason = rejection_reason(F.col("status"), F.col("body"))
    users = F.when(reason.isNull(), parse_user_array(F.col("body")))
    exploded = pages.select(
        "page_id", "url", "status", "fetched_at", reason.alias("reason"),
        F.posexplode_outer(users).alias("pos", "u"),
    )
    return exploded.select(
        "page_id", "url", "status", "fetched_at", "reason", "pos", *user_fields(F.col("u"))
    )


def records_of(parsed: DataFrame) -> DataFrame:
    """The user records of :func:`parse_pages` output (as :func:`user_records`)."""
    return parsed.filter(F.col("reason").isNull() & F.col("pos").isNotNull()).select(
        "page_id", "pos", "fetched_at", "id", "name", "username", "email", "city"
    )


def rejections_of(parsed: DataFrame) -> DataFrame:
    """The rejected pages of :func:`parse_pages` output (as :func:`rejected_pages`)."""
    return parsed.filter(F.col("reason").isNotNull()).select("page_id", "url", "status", "reason")


JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def fields_of(record: dict) -> set[tuple[str, str]]:
    """Path and JSON type of every key of ``record`` and of the objects in it; arrays aren't entered."""
    found, objects = set(), [("", record)]
    while objects:
        prefix, fields = objects.pop()
        for key, value in fields.items():
            found.add((prefix + key, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                objects.append((prefix + key + ".", value))
    return found


def field_inventory(pages: DataFrame) -> DataFrame:
    """Every field of the objects in accepted pages, by ``path`` (keys joined by dots) and ``json_type``.

    ``n_records`` counts the objects that have the field with this type, ``n_pages`` their pages. The keys
    can be any and nest to any depth, so the objects are walked page by page, and only counts leave a task.
    A key that an object repeats counts with its last value."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records, pages_with = Counter(), Counter()
            for body in batch["body"]:
                # Digits don't matter here, and very long numbers would be refused.
                elements = json.loads(body, parse_int=lambda digits: 0)
                on_page = Counter(field for element in elements if isinstance(element, dict) for field in fields_of(element))
                records.update(on_page)
                pages_with.update(on_page.keys())
            rows = [(path.encode("utf-8", "replace").decode(), kind, n, pages_with[path, kind]) for (path, kind), n in records.items()]
            yield pd.DataFrame(rows, columns=["path", "json_type", "n_records", "n_pages"])

    accepted = pages.filter((F.col("status") == 200) & is_json_array(F.col("body"))).select("body")
    counts = accepted.mapInPandas(count, "path string, json_type string, n_records bigint, n_pages bigint")
    return counts.groupBy("path", "json_type").agg(F.sum("n_records").alias("n_records"), F.sum("n_pages").alias("n_pages"))
