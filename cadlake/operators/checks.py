"""Warnings computed in the same pass as the data.

``report_when_observed`` attaches an ``Observation`` to a DataFrame and logs
a message once the first action on it (run by the caller) has finished, so a
lazily returned result can still warn about empty output or missing codes
without an extra job over the data.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger(__name__)


def report_when_observed(df: DataFrame, name: str, metrics: dict[str, Column],
                         message: Callable[[dict], str | None], level: int = logging.WARNING) -> DataFrame:
    """``df`` with ``metrics`` observed; ``message(values)`` is logged at
    ``level`` (when it returns text) after the first action completes."""
    observation = Observation(name)
    observed = df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()])

    def report() -> None:
        try:
            text = message(observation.get)
        except Exception as exc:
            log.debug("observation %s ended without values: %s", name, exc)
            return
        if text:
            log.log(level, text)

    threading.Thread(target=report, name=f"observe-{name}", daemon=True).start()
    return observed
