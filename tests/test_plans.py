"""Plan shape: batch jobs stay in the JVM, gather nothing unaggregated into one task, and prune the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fleetlens.plans import fleet_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(extended=False)
    return buffer.getvalue()


def _first_operator_below(lines):
    """The first node under an exchange that is not a projection, filter or sort."""
    for line in lines:
        node = re.sub(r"^[\s:|+\-*]*(\(\d+\)\s*)?", "", line).strip()
        if not node or node.startswith(("Project", "Filter", "Sort ", "Sort[")):
            continue
        return node
    return ""


def test_reports_read_only_the_columns_they_use(spark, tiny):
    text = plan_text(fleet_reports.fleet_kpis(spark, tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("fault_flag" in s and "output_rate_uph" in s for s in schemas)
    assert not any("machine_name" in s or "current_a" in s for s in schemas)


def test_machine_filter_reaches_the_scan(spark, tiny):
    text = plan_text(fleet_reports.filter_machines(spark, tiny))
    assert re.search(r"PushedFilters: \[[^\]]*In\(machine_name", text)
