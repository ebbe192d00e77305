"""Property test of the landed-export parser: any table written by Python's csv writer reads
back field for field, whatever the quotes, commas and line breaks inside the values."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.sources.landing import parse_export
from marquee.sources.tables import MOVIE_COLUMNS

# Field text made up by the generator: letters, digits, quotes, commas, spaces and breaks.
text = st.text(alphabet=st.sampled_from(list('ab ",\n\r\t1Š')), min_size=1, max_size=12).filter(
    lambda v: v not in ("NA",) and v.strip(" ") != "" and not v.startswith("\ufeff")
)


@settings(max_examples=60, deadline=None)
@given(
    rows=st.lists(st.lists(text, min_size=len(MOVIE_COLUMNS), max_size=len(MOVIE_COLUMNS)), min_size=1, max_size=6),
    line_end=st.sampled_from(["\n", "\r\n"]),
    final_break=st.booleans(),
)
def test_written_tables_read_back(rows, line_end, final_break):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(MOVIE_COLUMNS)
    writer.writerows(rows)
    content = buffer.getvalue()
    if not final_break:
        content = content[: -len(line_end)]
    parsed = list(parse_export("landing/x/export.csv", content.encode("utf-8")))
    assert [r["status"] for r in parsed] == ["ok"] * len(rows)
    for row, got in zip(rows, parsed):
        assert [got[c] for c in MOVIE_COLUMNS] == row
