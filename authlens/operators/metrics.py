"""A small metric layer: measures, simple / ratio / derived metrics, and a
query that computes any set of metrics grouped by any dimensions.

Each metric carries its own filter.  A metric query compiles to one
``groupBy(dimensions).agg(...)`` in which every simple metric is a
conditional aggregate (``sum(when(filter, expr))``), so metrics with
different filters share one scan and one shuffle.  Ratios and derived
metrics are projected from the aggregated row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions.rates import ratio


@dataclass(frozen=True)
class Measure:
    """An aggregation over one row expression: 'count', 'sum' or 'count_distinct'."""

    agg: str
    expr: Callable[[], Column]

    def over(self, keep: Column | None) -> Column:
        value = self.expr()
        if keep is not None:
            value = F.when(keep, value)
        if self.agg == "count":
            return F.count(value)
        if self.agg == "sum":
            return F.sum(value)
        if self.agg == "count_distinct":
            return F.count_distinct(value)
        raise ValueError(f"unknown aggregation {self.agg}")


@dataclass(frozen=True)
class Simple:
    measure: str
    filter: Callable[[], Column] | None = None


@dataclass(frozen=True)
class Ratio:
    numerator: str
    denominator: str
    filter: Callable[[], Column] | None = None


@dataclass(frozen=True)
class Derived:
    inputs: tuple[str, ...]
    expr: Callable[..., Column]


def _approved() -> Column:
    return F.col("is_approved")


RETRY_ACTIONS = ("retry_at_better_time", "reroute_or_retry_once", "step_up_authentication")
DO_NOT_RETRY_ACTIONS = ("stop_and_treat_as_cancellation", "hard_stop")

MEASURES: dict[str, Measure] = {
    "attempts": Measure("count", lambda: F.col("transaction_key")),
    "approvals": Measure("count", lambda: F.when(_approved(), 1)),
    "non_approvals": Measure("count", lambda: F.when(_approved(), None).otherwise(1)),
    "attempted_value_usd": Measure("sum", lambda: F.col("amount_usd")),
    "approved_value_usd": Measure("sum", lambda: F.when(_approved(), F.col("amount_usd")).otherwise(0)),
    "declined_value_usd": Measure("sum", lambda: F.when(_approved(), 0).otherwise(F.col("amount_usd"))),
    "retry_eligible_declined_value_usd": Measure(
        "sum",
        lambda: F.when(~_approved() & F.col("business_action").isin(*RETRY_ACTIONS), F.col("amount_usd")).otherwise(0),
    ),
    "do_not_retry_declined_value_usd": Measure(
        "sum",
        lambda: F.when(~_approved() & F.col("business_action").isin(*DO_NOT_RETRY_ACTIONS), F.col("amount_usd"))
        .otherwise(0),
    ),
    "creator_earnings_usd": Measure("sum", lambda: F.when(_approved(), F.col("creator_share_usd")).otherwise(0)),
    "creator_earnings_lost_usd": Measure("sum", lambda: F.when(_approved(), 0).otherwise(F.col("creator_share_usd"))),
    "paying_fans": Measure("count_distinct", lambda: F.when(_approved(), F.col("fan_email_token"))),
}


def payment_base() -> Column:
    """Countable payments: not a card check, safe to count."""
    return F.col("is_payment") & F.col("is_analysis_eligible")


METRICS: dict[str, Simple | Ratio | Derived] = {
    "payment_attempts": Simple("attempts", payment_base),
    "approved_payments": Simple("approvals", payment_base),
    "declined_payments": Simple("non_approvals", payment_base),
    "authorisation_rate": Ratio("approved_payments", "payment_attempts"),
    "fan_present_authorisation_rate": Ratio(
        "approved_payments", "payment_attempts", lambda: F.col("payment_group") == "fan-initiated"
    ),
    "renewal_authorisation_rate": Ratio(
        "approved_payments", "payment_attempts", lambda: F.col("revenue_stream") == "subscription renewal"
    ),
    "attempted_value_usd": Simple("attempted_value_usd", payment_base),
    "approved_value_usd": Simple("approved_value_usd", payment_base),
    "declined_value_usd": Simple("declined_value_usd", payment_base),
    "value_authorisation_rate": Ratio("approved_value_usd", "attempted_value_usd"),
    "retry_eligible_declined_value_usd": Simple("retry_eligible_declined_value_usd", payment_base),
    "do_not_retry_declined_value_usd": Simple("do_not_retry_declined_value_usd", payment_base),
    "creator_earnings_usd": Simple("creator_earnings_usd", payment_base),
    "creator_earnings_lost_usd": Simple("creator_earnings_lost_usd", payment_base),
    "platform_revenue_usd": Derived(("approved_value_usd", "creator_earnings_usd"), lambda a, c: a - c),
    "paying_fans": Simple("paying_fans", payment_base),
    "all_rows": Simple("attempts"),
    "all_row_approvals": Simple("approvals"),
    "eligible_rows": Simple("attempts", lambda: F.col("is_analysis_eligible")),
    "analysis_eligible_share": Ratio("eligible_rows", "all_rows"),
    "card_verification_pass_rate": Ratio(
        "all_row_approvals", "all_rows",
        lambda: (F.col("transaction_purpose") == "card_verification") & F.col("is_analysis_eligible"),
    ),
}


def _business_action() -> Column:
    return F.coalesce(F.col("business_action"), F.when(~_approved(), F.lit("reason_not_captured")))


# Dimension name -> expression over the flagged attempts.
DIMENSIONS: dict[str, Callable[[], Column]] = {
    **{
        name: (lambda n=name: F.col(n))
        for name in (
            "gateway", "merchant_account", "revenue_stream", "payment_group", "initiator_inferred", "mit_stage",
            "transaction_purpose", "amount_band", "issuer_segment", "card_scheme", "fan_country", "region",
            "geo_corridor", "avs_outcome", "three_ds_status", "gateway_status", "decline_category",
            "is_payment", "is_analysis_eligible",
        )
    },
    "issuer_name": lambda: F.col("issuer_name_std"),
    "decline_reason": lambda: F.col("decline_reason_std"),
    "business_action": _business_action,
}

TIME_GRAINS = ("day", "week", "month", "quarter", "year")


def _and(a: Callable[[], Column] | None, b: Callable[[], Column] | None) -> Column | None:
    parts = [f() for f in (a, b) if f is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return F.coalesce(out, F.lit(False))


def _combine(a: Callable[[], Column] | None, b: Callable[[], Column] | None) -> Callable[[], Column] | None:
    if a is None or b is None:
        return a or b

    def both() -> Column:
        return a() & b()

    return both


@dataclass(frozen=True)
class Model:
    """What a metric query can name.  ``extended`` adds a caller's own declarations."""

    measures: Mapping[str, Measure]
    metrics: Mapping[str, Simple | Ratio | Derived]
    dimensions: Mapping[str, Callable[[], Column]]

    def extended(
        self, measures: Mapping[str, Measure] | None = None,
        metrics: Mapping[str, Simple | Ratio | Derived] | None = None,
        dimensions: Mapping[str, Callable[[], Column]] | None = None,
    ) -> Model:
        """A model with these declarations too; this one stays as it is.

        Names that are taken stop with ``ValueError``, so no known figure changes meaning.
        """
        added = (measures or {}, metrics or {}, dimensions or {})
        taken = [n for old, new in zip((self.measures, self.metrics, self.dimensions), added) for n in new if n in old]
        if taken:
            raise ValueError(f"already declared: {taken}")
        return Model({**self.measures, **added[0]}, {**self.metrics, **added[1]}, {**self.dimensions, **added[2]})


PAYMENTS = Model(MEASURES, METRICS, DIMENSIONS)


@dataclass
class _Plan:
    model: Model
    aggs: dict[str, Column] = field(default_factory=dict)
    outputs: dict[str, Column] = field(default_factory=dict)
    filters: list[Column | None] = field(default_factory=list)


def _compile(name: str, plan: _Plan, extra: Callable[[], Column] | None = None, alias: str | None = None) -> Column:
    """Aggregates needed by metric ``name`` (with an outer filter) and its output expression."""
    metric = plan.model.metrics[name]
    alias = alias or name
    if isinstance(metric, Simple):
        keep = _and(metric.filter, extra)
        plan.filters.append(keep)
        plan.aggs[alias] = plan.model.measures[metric.measure].over(keep).alias(alias)
        return F.col(alias)
    if isinstance(metric, Ratio):
        both = _combine(metric.filter, extra)
        # Each side keeps its own alias, so a ratio of a metric to itself
        # under different filters never collapses to 1.
        num = _compile(metric.numerator, plan, both, f"_{alias}__num")
        den = _compile(metric.denominator, plan, both, f"_{alias}__den")
        return ratio(num, den)
    inputs = [_compile(i, plan, extra, f"_{alias}__{i}") for i in metric.inputs]
    return metric.expr(*inputs)


def metric_query(
    flagged: DataFrame,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    where: Column | None = None,
    grain: str | None = None,
    time_dimension: str = "reporting_date",
    model: Model = PAYMENTS,
) -> DataFrame:
    """Compute ``metrics`` grouped by ``group_by`` dimensions in one aggregation.

    Groups appear when at least one row passes at least one metric's filter.
    Sums are cast to double; counts stay whole numbers.  Pass ``PAYMENTS.extended(...)``
    as ``model`` to use measures, metrics and dimensions of your own.
    """
    plan = _Plan(model)
    for m in metrics:
        plan.outputs[m] = _compile(m, plan)
    df = flagged if where is None else flagged.filter(where)
    if plan.filters and all(f is not None for f in plan.filters):
        any_kept = plan.filters[0]
        for f in plan.filters[1:]:
            any_kept = any_kept | f
        df = df.filter(any_kept)
    dims = [model.dimensions[d]().alias(d) for d in group_by]
    if grain is not None:
        if grain not in TIME_GRAINS:
            raise ValueError(f"unknown grain {grain}")
        dims = [F.date_trunc(grain, F.col(time_dimension)).cast("date").alias(f"metric_{grain}")] + dims
    grouped = df.groupBy(*dims) if dims else df
    agg = grouped.agg(*plan.aggs.values())
    keys = [f"metric_{grain}"] if grain else []
    keys += list(group_by)
    out = []
    for m in metrics:
        expr = plan.outputs[m]
        metric = model.metrics[m]
        if isinstance(metric, Simple) and model.measures[metric.measure].agg != "sum":
            out.append(expr.cast("bigint").alias(m))
        else:
            out.append(expr.cast("double").alias(m))
    return agg.select(*keys, *out)


def day_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day in ``[start, end)`` as ``date_day``."""
    last = end - timedelta(days=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("interval 1 day"))).alias("date_day")
    )


def metric_over_spine(
    flagged: DataFrame, spine: DataFrame, metrics: Sequence[str], grain: str = "month",
    zero_filled: Sequence[str] = (),
) -> DataFrame:
    """Metrics per period of the spine, keeping periods without rows."""
    periods = spine.select(F.date_trunc(grain, F.col("date_day")).cast("date").alias(f"metric_{grain}")).distinct()
    values = metric_query(flagged, metrics, grain=grain)
    joined = periods.join(values, f"metric_{grain}", "left")
    cols = [F.col(f"metric_{grain}")]
    for m in metrics:
        c = F.col(m)
        cols.append((F.coalesce(c, F.lit(0)).cast(values.schema[m].dataType) if m in zero_filled else c).alias(m))
    return joined.select(*cols)
