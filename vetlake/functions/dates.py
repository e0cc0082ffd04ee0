"""Date helpers. Sessions run in UTC (see ``vetlake.session``), so ``to_date``
of a timestamp is its UTC calendar date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.text import col_


def utc_date(c) -> Column:
    return F.to_date(col_(c))


def month_start(c) -> Column:
    return F.trunc(col_(c), "month")


def as_of_date(spark: SparkSession, as_of=None) -> Column:
    """The reporting date: an explicit date or ISO text, the ``vetlake.as_of``
    setting, or today's UTC date."""
    if as_of is None:
        as_of = spark.conf.get("vetlake.as_of", None)
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.to_date(F.lit(str(as_of)))


def twelve_months_before(c) -> Column:
    """Same day twelve calendar months earlier; a day missing in that month
    becomes its last day (2024-02-29 gives 2023-02-28)."""
    return F.add_months(col_(c), -12)
