"""Test that each job returns the same rows as the SQL file of the same name in its package's `sql` folder, if any."""

import pytest

from sensorframe.cli import QUERIES
from sensorframe.portable_sql import SQL_FILES
from tests.compare import assert_same_rows


@pytest.mark.queries(of=[query for name, query in QUERIES.items() if name in SQL_FILES])
def test_query_matches_reference_sql(outcome):
    assert outcome.table.num_rows > 0
    assert_same_rows(outcome.table, outcome.stated(outcome.name))


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
