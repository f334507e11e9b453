"""Find a query's job function by the query's name."""

from __future__ import annotations

import importlib
import pkgutil

import loomstar.plans
import loomstar.streaming


def job(name: str):
    for package in (loomstar.plans, loomstar.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            fn = getattr(module, f"{name}_job", None)
            if fn is not None:
                return fn
    raise KeyError(name)
