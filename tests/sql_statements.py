"""Pairs of (job, SQL stating its result) gathered from the library's plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = [
    "blotter.plans.distributions",
    "blotter.plans.profiles",
    "blotter.plans.quality",
    "blotter.plans.curation",
    "blotter.plans.rates",
    "blotter.plans.regression",
    "blotter.plans.classify",
    "blotter.plans.spatial",
    "blotter.plans.patterns",
    "blotter.plans.forecast",
    "blotter.streaming.jobs",
]


def job_sql_pairs() -> list[tuple[str, object, str]]:
    pairs = []
    for name in PLAN_MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    pairs.append((attr[:-4].lower(), job, getattr(mod, attr)))
    return pairs
