"""Physical-plan checks: no Python UDFs, no single-task exchanges of data, pruned scans."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil
import re

import pytest

import postflow.plans

SKIP = {"common"}
# The one deliberate global step: a window over one row per range partition.
SINGLE_TASK_OK = {"sequence_message_keys"}


def _jobs():
    out = []
    for m in pkgutil.iter_modules(postflow.plans.__path__, "postflow.plans."):
        if m.name.rsplit(".", 1)[1] in SKIP:
            continue
        mod = importlib.import_module(m.name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            extra_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == mod.__name__ and names[:2] == ["spark", "data_dir"] and extra_have_defaults
                    and not name.startswith("_")):
                out.append((name, fn))
    return sorted(out)


JOBS = _jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_jobs_found():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_plan_stays_in_the_jvm_and_parallel(spark, name, fn):
    plan = _plan(fn(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"
    if name not in SINGLE_TASK_OK:
        assert "SinglePartition" not in plan, f"{name} moves data through one task"


def test_scan_reads_only_needed_columns(spark):
    from postflow.plans.hashtags import tracked_hashtag_hours

    df = tracked_hashtag_hours(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", text)
    assert schemas and all("user" not in s and "retweet_count" not in s for s in schemas)
    assert "hashpartitioning" not in _plan(df)  # map-only: no shuffle by key
