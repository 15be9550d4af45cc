"""Registry of all reports and jobs by name, for the CLI and external schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradehall.models import delivery_time, recommendations, refund_risk
from tradehall.plans import (
    allocation,
    backoffice,
    ingest,
    load,
    maintenance,
    publish,
    update,
)
from tradehall.reports import (
    audits,
    catalog,
    categories,
    currencies,
    customers,
    estimates,
    logistics,
    payments,
    sales,
    sellers,
)
from tradehall.streaming import backlog, demand, inserts, ratings

_MODULES = (
    *(sales, sellers, customers, catalog, categories, payments, currencies, logistics),
    *(estimates, audits),
    *(ingest, load, update, backoffice, maintenance, allocation, publish),
    *(inserts, backlog, demand, ratings),
    *(delivery_time, refund_risk, recommendations),
)


def _is_job(module, name: str, member: object) -> bool:
    """Check whether `member` is a public `(spark, source, ...) -> DataFrame` function defined in `module`."""
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module.__name__
    ):
        return False
    signature = inspect.signature(member)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation == "DataFrame"


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(module, name, member)
}
