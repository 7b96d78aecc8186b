"""Job names and their functions, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kartwheel.plans import (account_jobs, catalog_jobs, command_jobs, order_jobs,
                             placement_jobs, reports, sales_jobs, shop_close
                             )

_MODULES = (reports, order_jobs, account_jobs, placement_jobs,
            command_jobs, catalog_jobs, sales_jobs, shop_close,)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, tables_dir)`` job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            own = getattr(fn, "__module__", "") == module.__name__
            if name.startswith("_") or not callable(fn) or not own:
                continue
            params = list(fn.__code__.co_varnames[:fn.__code__.co_argcount])
            if params[:2] == ["spark", "tables_dir"] and (len(params) == 2 or fn.__defaults__):
                found[name] = fn
    return dict(sorted(found.items()))
