"""Column expressions shared by the jobs. All of them are built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM."""

from marquee.functions.numbers import (
    clean_duration,
    decimal_text,
    duration_number,
    nan_to_null,
    vote_value,
)
from marquee.functions.text import (
    email_domain,
    email_problem,
    file_extension,
    file_name,
    normalize_email,
    split_list,
    strip_ws,
)

__all__ = [
    "clean_duration",
    "decimal_text",
    "duration_number",
    "email_domain",
    "email_problem",
    "file_extension",
    "file_name",
    "nan_to_null",
    "normalize_email",
    "split_list",
    "strip_ws",
    "vote_value",
]
