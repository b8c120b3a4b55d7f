"""Every report with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from marketlens.plans import jobs
from tests import oracle

NAMES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and oracle.statement_for(n)
)


@pytest.mark.parametrize("name", NAMES)
def test_small_extracts(spark, small_root, name):
    ok, msg = oracle.compare(getattr(jobs, name)(spark, small_root), small_root,
                             oracle.statement_for(name))
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_odd_extracts(spark, odd_root, name):
    if not os.path.isdir(odd_root):
        pytest.skip("no odd extracts next to the test data")
    ok, msg = oracle.compare(getattr(jobs, name)(spark, odd_root), odd_root,
                             oracle.statement_for(name))
    assert ok, msg
