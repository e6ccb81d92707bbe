"""Every job that has reference SQL returns exactly the rows the SQL states."""

import pytest

from ledgerlift import runbook
from ledgerlift.sql import available, load

from comparison import assert_same_rows, duck

NAMES = [n for n in available() if hasattr(runbook, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(runbook, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(runbook, name)(spark, odd)
    assert_same_rows(df, duck(odd), load(name))
