"""The nine funnel and spend metrics and the reports built on them.

Each metric is a conditional count or sum evaluated per row and folded by a
single hash aggregate (partial aggregation before the shuffle, final after), so
a report costs one pruned scan and one shuffle of at most one row per group and
map task, whatever the skew of the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

METRIC_COLUMNS = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "impressions",
    "clicks",
    "bids",
    "wins",
    "ad_spend",
    "ad_cost",
]

# Log columns the metrics read.
METRIC_INPUTS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
]


def _is(col: str, value: int) -> Column:
    """A flag is true only when it equals ``value``; NULL is false."""
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def _at_least(col: str, value: int) -> Column:
    return F.coalesce(F.col(col) >= F.lit(value), F.lit(False))


def row_metrics(ad_request_min_node: int | None = None) -> list[Column]:
    """The nine per-row contributions as named columns: seven 0/1 flags and two amounts."""
    return [e.alias(n) for e, n in zip(_row_metric_exprs(ad_request_min_node), METRIC_COLUMNS)]


def _row_metric_exprs(ad_request_min_node: int | None = None) -> list[Column]:
    """The nine per-row contributions, in output order: seven 0/1 flags and two amounts.

    ``ad_request_min_node``: ``None`` counts ad requests with ``processnode = 3``;
    a number counts those with ``processnode >=`` it.
    """
    request = _is("requestmode", 1)
    billable = _is("iseffective", 1) & _is("isbilling", 1)
    won = billable & _is("iswin", 1)
    if ad_request_min_node is None:
        ad_node = _is("processnode", 3)
    else:
        ad_node = _at_least("processnode", ad_request_min_node)

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    def amount(cond: Column, value: str) -> Column:
        return F.when(cond, F.coalesce(F.col(value).cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))

    return [
        flag(request & _at_least("processnode", 1)),
        flag(request & _at_least("processnode", 2)),
        flag(request & ad_node),
        flag(_is("requestmode", 2) & _is("iseffective", 1)),
        flag(_is("requestmode", 3) & _is("iseffective", 1)),
        flag(billable & _is("isbid", 1)),
        flag(won & F.coalesce(F.col("adorderid") != F.lit(0), F.lit(False))),
        amount(won, "winprice"),
        amount(won, "adpayment"),
    ]


def metric_aggregates(ad_request_min_node: int | None = None, money_divisor: float = 1.0) -> list[Column]:
    """Aggregate expressions for the nine metrics: sums of ``row_metrics``.

    ``money_divisor`` scales spend and cost after summing.
    """
    out = []
    for expr, name in zip(_row_metric_exprs(ad_request_min_node), METRIC_COLUMNS):
        if name in ("ad_spend", "ad_cost"):
            total = F.coalesce(F.sum(expr), F.lit(0.0))
            if money_divisor != 1.0:
                total = total / F.lit(float(money_divisor))
            out.append(total.alias(name))
        else:
            out.append(F.sum(expr).cast("long").alias(name))
    return out


def metrics_report(
    log: DataFrame,
    keys: list[str | Column],
    ad_request_min_node: int | None = None,
    money_divisor: float = 1.0,
) -> DataFrame:
    """Group the log by ``keys`` and compute the nine metrics per group.

    Grouping compares keys exactly; NULL forms its own group. With no keys the
    result is one row over the whole log.
    """
    aggs = metric_aggregates(ad_request_min_node, money_divisor)
    if not keys:
        return log.agg(*aggs)
    return log.groupBy(*keys).agg(*aggs)
