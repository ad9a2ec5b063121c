"""Every job that states its result as reference SQL matches DuckDB on the same tables.

Runs on the smallest release folder and on the copy with planted nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from rateframe.plans import (changes, cleaning, comparisons, evaluation, features, history, profiling, revisions,
                             trend_models, tuning)

MODULES = (cleaning, profiling, features, evaluation, revisions, comparisons, tuning, changes, history, trend_models)


def _cases():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            job = attr[:-4].lower()
            if callable(getattr(module, job, None)):
                yield pytest.param(module, job, getattr(module, attr), id=job)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module, job, sql", list(_cases()))
def test_job_matches_reference_sql(spark, folder, module, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(getattr(module, job)(spark, data_dir), duck(data_dir, sql))


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
              "TIMESTAMP WITH TIME ZONE": "timestamp", "DOUBLE[]": "array<double>", "BOOLEAN": "boolean"}


@pytest.mark.parametrize("module, job, sql", list(_cases()))
def test_job_schema_matches_reference_sql(spark, module, job, sql):
    data_dir = os.path.join(data_root(), "sf0.001")
    described = duck(data_dir, f"DESCRIBE ({sql})")
    want = [(r[0], DUCK_TYPES.get(r[1], r[1])) for r in described]
    got = [(f.name, f.dataType.simpleString()) for f in getattr(module, job)(spark, data_dir).schema.fields]
    assert got == want
