"""Jobs over the raw chain exports, one function per job.

Every job takes ``(spark, source, ...)`` where ``source`` is the folder holding the raw
tables, and returns a DataFrame. Where a job's result can also be stated as plain SQL over
the raw tables, the SQL sits beside its module as ``<job>.sql`` and serves as an
independent statement of what the job returns.
"""

from __future__ import annotations

import importlib
from importlib import resources

MODULES = (
    "ledgerline.plans.etl",
    "ledgerline.plans.audits",
    "ledgerline.plans.reconcile",
    "ledgerline.plans.activity",
    "ledgerline.plans.accounts",
    "ledgerline.plans.timeline",
    "ledgerline.plans.contracts",
    "ledgerline.plans.approx",
    "ledgerline.plans.graph",
    "ledgerline.plans.models",
)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def result_sql(name: str) -> str | None:
    """The SQL statement of job ``name``'s result, if there is one."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def result_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
