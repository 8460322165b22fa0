"""Plan guards: every batch job stays on built-in expressions, never plans a
nested-loop or cartesian join, and never runs a window over one unpartitioned
stream of rows (except the ranking of an already-limited top-k)."""

import inspect
import re

import pytest

from tests.helpers import data_root
from tickerlens.operators import audit, batches, correlation, corpus, fact, ingest, reports, \
    staged, warehouse

MODULES = [audit, batches, correlation, corpus, fact, ingest, reports, staged, warehouse]
JOBS = sorted(
    (f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn)
    for m in MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == m.__name__)

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
             "CartesianProduct"]
TOP_K = {"reports.top_positive_articles_job", "reports.top_negative_articles_job"}


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, name, job):
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    if name not in TOP_K:
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(
                    r"windowspecdefinition\(([^,()]* (ASC|DESC) NULLS|specifiedwindowframe)",
                    line), \
                    f"{name} has an unpartitioned window: {line.strip()[:200]}"
