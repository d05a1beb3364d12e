"""Find a query function of the library by name."""

from __future__ import annotations

import importlib

MODULES = ["marquee.plans.analytics", "marquee.plans.catalogue", "marquee.plans.quality",
           "marquee.plans.loads", "marquee.plans.gold", "marquee.plans.reports",
           "marquee.plans.pipeline", "marquee.plans.late_links", "marquee.plans.restatements",
           "marquee.plans.documents", "marquee.plans.results_increment", "marquee.plans.storage", "marquee.streaming.movies"]


def query_function(name: str):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
