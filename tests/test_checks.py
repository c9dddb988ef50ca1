"""Warnings taken from observations of the same pass as the data."""

from __future__ import annotations

import logging
import time

from pyspark.sql import functions as F

from cadlake.operators.checks import report_when_observed


def test_warning_is_logged_after_the_callers_action(spark, caplog):
    caplog.set_level(logging.WARNING, logger="cadlake.operators.checks")
    df = report_when_observed(spark.range(0), "empty_probe", {"rows": F.count(F.lit(1))},
                              lambda v: "probe is empty" if v.get("rows", 0) == 0 else None)
    assert df.count() == 0
    deadline = time.time() + 30
    while time.time() < deadline and "probe is empty" not in caplog.text:
        time.sleep(0.2)
    assert "probe is empty" in caplog.text


def test_no_warning_when_the_message_is_empty(spark, caplog):
    caplog.set_level(logging.WARNING, logger="cadlake.operators.checks")
    df = report_when_observed(spark.range(5), "full_probe", {"rows": F.count(F.lit(1))},
                              lambda v: "probe is empty" if v.get("rows", 0) == 0 else None)
    assert df.count() == 5
    time.sleep(1)
    assert "probe is empty" not in caplog.text
