"""The command line finds jobs by name."""

from __future__ import annotations

import pytest

from marquee.cli import find_job
from marquee.plans import movies, staff


def test_find_job_by_name():
    assert find_job("genre_counts") is movies.genre_counts
    assert find_job("employees_above_manager") is staff.employees_above_manager
    with pytest.raises(SystemExit):
        find_job("no_such_job")
