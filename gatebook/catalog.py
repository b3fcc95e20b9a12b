"""Registry of jobs and reports, keyed by name.

A job is a public function in one of the modules below that takes a session and a data directory,
has defaults for all other parameters and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gatebook.models import anomalies, forecast, profiles, risk, stays
from gatebook.plans import (
    analysis_facts,
    build,
    daily_fact,
    dashboard,
    dimensions,
    events,
    exports,
    repair,
    text_ingest,
)
from gatebook.reports import (
    campus,
    departments,
    inspection,
    quality,
    rankings,
    sessions,
    sketches,
    trends,
)
from gatebook.streaming import counters, ingest, pairing

Job = Callable[..., DataFrame]

SECTIONS = {
    "loads": (
        build,
        dimensions,
        events,
        text_ingest,
        daily_fact,
        analysis_facts,
        repair,
    ),
    "exports": (dashboard, exports),
    "reports": (
        rankings,
        trends,
        departments,
        campus,
        sessions,
        inspection,
        quality,
        sketches,
    ),
    "streams": (ingest, counters, pairing),
    "models": (profiles, stays, risk, forecast, anomalies),
}


def get_jobs(*sections: str) -> dict[str, Job]:
    """Return the jobs in the given sections (all by default), keyed by name."""
    return {
        name: function
        for section in sections or SECTIONS
        for module in SECTIONS[section]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def describe_job(job: Job) -> str:
    """Return a job's docstring as plain text. The first line is a standalone summary."""
    return inspect.getdoc(job).replace("``", "")
