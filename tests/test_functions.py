"""Column expressions on small hand-built rows, including the odd ones the export holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import (
    clean_duration,
    duration_number,
    email_domain,
    email_problem,
    file_extension,
    nan_to_null,
    normalize_email,
    split_list,
    vote_value,
)


def values(spark, data, schema, expr):
    df = spark.createDataFrame(data, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_clean_duration_keeps_positive_decimals_truncated(spark):
    data = [(None,), ("0",), ("-5",), ("unknown",), ("90.7",), ("0.5",), (" 97 ",), ("1e2",), ("1d",), ("1e20",), ("NaN",), ("Infinity",)]
    got = values(spark, data, "d string", clean_duration("d"))
    assert got == [None, None, None, None, 90, 0, 97, 100, None, None, None, None]


def test_duration_number_keeps_zero_and_negatives(spark):
    got = values(spark, [("0",), ("-5.9",), ("x",), ("12",)], "d string", duration_number("d"))
    assert got == [0, -5, None, 12]


def test_vote_value_rejects_comma_decimals_nan_and_words(spark):
    data = [("7.3",), ("7,3",), ("NaN",), ("unrated",), (None,), (" 8.1 ",), ("10",)]
    assert values(spark, data, "v string", vote_value("v")) == [7.3, None, None, None, None, 8.1, 10.0]


def test_nan_to_null(spark):
    got = values(spark, [(float("nan"),), (None,), (1.5,)], "x double", nan_to_null("x"))
    assert got == [None, None, 1.5]


def test_split_list_trims_drops_empty_and_repeats(spark):
    data = [("Action, Drama",), ("drama ,Drama, ,Drama",), (None,), ("",), ("  Comedy  ",)]
    got = values(spark, data, "g string", split_list("g"))
    assert got == [["Action", "Drama"], ["drama", "Drama"], None, [], ["Comedy"]]


def test_email_normalization_and_domain(spark):
    data = [(" Info@Example.COM",), ("a@b.org ",), (None,), ("no-at-sign",), ("x@y@Z.net",)]
    assert values(spark, data, "e string", normalize_email("e")) == [
        "info@example.com", "a@b.org", None, "no-at-sign", "x@y@z.net",
    ]
    assert values(spark, data, "e string", email_domain("e")) == [
        "example.com", "b.org", None, None, "z.net",
    ]


def test_email_problem(spark):
    # Addresses made up for the test.
    data = [
        (None,), ("ok@example.com",), ("  OK@EXAMPLE.COM ",), ("a b@example.com",), ("@example.com",),
        ("x@example",), ("x@.example",), ("x@example.",), ("x@@example.com",), ("",), ("x@a.b.",),
    ]
    got = values(spark, data, "e string", email_problem("e"))
    assert got == [
        "missing", None, None, "malformed", "malformed", "malformed", "malformed", "malformed",
        "malformed", "malformed", None,
    ]


def test_file_extension(spark):
    data = [
        ("landing/a/movies.CSV",), ("landing/a/.hidden",), ("landing/a/_SUCCESS",),
        ("landing/a.b/noext",), ("landing/a/x.csv.tmp",), ("landing/a/.x.json",),
    ]
    assert values(spark, data, "p string", file_extension("p")) == ["csv", "", "", "", "tmp", "json"]


def test_expressions_run_under_either_ansi_setting(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", setting)
            got = values(spark, [("abc",), ("1e400",)], "d string", F.struct(clean_duration("d"), vote_value("d")))
            assert [tuple(r) for r in got] == [(None, None), (None, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_split_list_matches_a_python_split_on_random_text(spark):
    import random

    rng = random.Random(8)
    alphabet = list("ab ,\t,Xé") + ["Drama", "drama", " Action "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    got = values(spark, [(t,) for t in texts], "g string", split_list("g"))
    for text, parts in zip(texts, got):
        expected = []
        for part in text.split(","):
            part = part.strip(" \t\n\r\f\v")
            if part and part not in expected:
                expected.append(part)
        assert parts == expected, text


def test_decimal_text_matches_python_on_random_text(spark):
    import math
    import random
    import re

    from marquee.functions import decimal_text

    rng = random.Random(12)
    alphabet = list("0123456789..eE+- ,d") + ["NaN", "inf", "unknown"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(400)]
    number = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    got = values(spark, [(t,) for t in texts], "t string", decimal_text("t"))
    for text, value in zip(texts, got):
        stripped = text.strip(" \t\n\r\f\v")
        expected = float(stripped) if number.match(stripped) else None
        if expected is not None and not math.isfinite(expected):
            expected = None
        assert value == expected, text


def test_email_and_extension_rules_match_python_on_random_text(spark):
    import random
    import re

    rng = random.Random(5)
    # Addresses and file names made up for the test.
    alphabet = list("ab@. _x/") + [" ", "\t", "@example.com", ".csv", "landing/"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    problems = values(spark, [(t,) for t in texts], "t string", email_problem("t"))
    extensions = values(spark, [(t,) for t in texts], "t string", file_extension("t"))
    valid = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")
    for text, problem, extension in zip(texts, problems, extensions):
        stripped = text.strip(" \t\n\r\f\v")
        assert problem == (None if valid.match(stripped) else "malformed"), text
        name = text.rsplit("/", 1)[-1]
        stem = name[1:] if name.startswith(".") else name
        assert extension == (stem.rsplit(".", 1)[-1].lower() if "." in stem else ""), text
