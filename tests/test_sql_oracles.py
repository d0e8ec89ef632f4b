"""Every job that has a ``<NAME>_SQL`` constant beside it must equal that SQL run in DuckDB.

The pairing is by name: ``FOO_SQL`` states the result of job ``foo`` in the same
module. Doubles are compared to six decimals and rows as unordered sets.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import sparkfold.plans
import sparkfold.streaming
from tests.support import assert_same


def _modules():
    for pkg in (sparkfold.plans, sparkfold.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            yield info.name, importlib.import_module(f"{pkg.__name__}.{info.name}")


def _pairs():
    for mod_name, mod in _modules():
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(getattr(mod, name), str):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(mod, name), id=f"{mod_name}.{job.__name__}")


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
