"""Job status reporting for callers that must continue after a failure."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The result of a single job run."""

    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    @property
    def exit_code(self) -> int:
        return 0 if self.succeeded else 1


def run_job(job: Callable[..., Any], *args: Any, **kwargs: Any) -> Outcome:
    """Run a job, log whether it succeeded and return a ``Outcome``."""
    try:
        job(*args, **kwargs)
    except Exception as error:
        logger.error(
            "%s failed: %s",
            job.__name__,
            error,
            exc_info=logger.isEnabledFor(logging.DEBUG),
        )
        return Outcome(error)
    logger.info("%s succeeded", job.__name__)
    return Outcome()
