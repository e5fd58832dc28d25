"""Detect anomalies in daily regional revenue that indicate a missing, duplicated or misparsed load."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    lead,
    lit,
    percentile,
    percentile_approx,
    sequence,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from depotlake.functions.money import cents, sum_or_zero, to_amount
from depotlake.functions.numbers import is_finite, ratio
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.schema import SALES_COLUMNS
from depotlake.sources.workspace import materialize

# Number of trading days on either side of a day in its baseline window.
WINDOW_RADIUS_DAYS = 14

# A region counts as open once it has sales on OPENING_DAYS days within OPENING_SPAN_DAYS, so outlier dates are ignored.
OPENING_DAYS = 5
OPENING_SPAN_DAYS = 60

# Single-day gaps are suspicious in regions where at most this fraction of trading days is followed by a gap.
RARE_GAP_THRESHOLD = 0.05

# In any region, a gap is suspicious if the probability of one that long occurring by chance is below this value.
IMPROBABLE_GAP_THRESHOLD = 1e-4

# A line is considered misparsed if its price exceeds this multiple of the product's median price.
MISPARSE_FACTOR = 10

# Minimum share of a day's lines or revenue needed to attribute an anomaly to duplicated or misparsed lines.
EVIDENCE_SHARE = 0.25

# Fewer duplicate lines than this may be legitimate order data.
MIN_REPEATS = 5

# One-sided tail probability and the corresponding z-score of a normal distribution.
TAIL_SHARE = 0.05
TAIL_DEVIATIONS = 1.645


def _compute_daily_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate line count, revenue, duplicate line count and misparsed revenue share by region and day."""
    price = col("unit_price")
    amount = col("cents").cast("decimal(15,0)") * col("count")
    median_prices = (
        sales.filter(isnotnull("product") & (price > 0) & is_finite(price))
        .groupBy("product")
        .agg(percentile_approx(price, 0.5, 100).alias("typical_price"))
    )
    is_misparsed = (
        ratio(col("totalprice"), col("quantity"))
        > col("typical_price") * MISPARSE_FACTOR
    )
    line_keys = [
        xxhash64(*SALES_COLUMNS),
        cents(col("totalprice")).alias("cents"),
        is_misparsed.alias("misread"),
    ]
    return (
        lookup_join(
            sales.dropna(subset=["region", "order_date"]),
            prepare_lookup_table(median_prices),
            ["product"],
            "left",
        )
        .groupBy("region", col("order_date").alias("sales_date"), *line_keys)
        .count()
        .groupBy("region", "sales_date")
        .agg(
            F.sum("count").alias("lines"),
            to_amount(sum_or_zero(amount)).alias("revenue"),
            F.sum(col("count") - 1).alias("repeated_lines"),
            zeroifnull(
                ratio(F.sum(when(col("misread"), amount)), F.sum(F.abs(amount)))
            ).alias("misread_share"),
        )
    )


def _filter_since_opening(daily_df: DataFrame) -> DataFrame:
    region_window = Window.partitionBy("region")
    span_days = datediff(
        lead("sales_date", OPENING_DAYS - 1).over(region_window.orderBy("sales_date")),
        "sales_date",
    )
    daily_df = daily_df.withColumn(
        "opens", when(span_days < OPENING_SPAN_DAYS, col("sales_date"))
    )
    daily_df = daily_df.withColumn("opens", F.min("opens").over(region_window))
    return daily_df.filter(col("sales_date") >= col("opens")).drop("opens")


def _weekday_factor(daily_df: DataFrame) -> Column:
    """Return the day-of-week seasonality factor: line volume across all regions relative to the average day."""
    lines_by_weekday = dict(
        daily_df.groupBy(F.weekday("sales_date")).agg(F.sum("lines")).collect()
    )
    factors = [
        7 * lines_by_weekday.get(weekday, 0) / max(sum(lines_by_weekday.values()), 1)
        for weekday in range(7)
    ]
    return get(lit(factors), F.weekday("sales_date"))


def _residual(metric: str, weekday_factor: Column) -> Column:
    """Return the residual on a square-root scale, which stabilises variance across low- and high-volume days."""
    return sqrt(greatest(metric, lit(0))) - sqrt(
        col(f"{metric}_level") * weekday_factor
    )


def _with_baseline(
    daily_df: DataFrame, metric: str, weekday_factor: Column
) -> DataFrame:
    """Add the centred rolling median over trading days and the tail percentiles of the region's residuals."""
    region_window = Window.partitionBy("region")
    rolling_window = region_window.orderBy("sales_date").rowsBetween(
        -WINDOW_RADIUS_DAYS, WINDOW_RADIUS_DAYS
    )
    level = greatest(
        percentile(ratio(col(metric), weekday_factor), 0.5).over(rolling_window), lit(0)
    )
    tails = percentile(
        _residual(metric, weekday_factor), [TAIL_SHARE, 1 - TAIL_SHARE]
    ).over(region_window)
    return daily_df.withColumn(f"{metric}_level", level).withColumn(
        f"{metric}_tails", tails
    )


def _robust_z_score(metric: str, weekday_factor: Column) -> Column:
    """Return the residual divided by the region's robust standard deviation.

    Bulk orders skew the residuals to the right, so each side has its own deviation. A lower bound on the deviation
    prevents regions with near-zero variance from being flagged for a change of a few percent.
    """
    residual = _residual(metric, weekday_factor)
    tails = col(f"{metric}_tails")
    deviation = when(residual < 0, -tails[0]).otherwise(tails[1]) / TAIL_DEVIATIONS
    return ratio(
        residual,
        greatest(deviation, sqrt(col(f"{metric}_level") * weekday_factor) / 20),
    )


def _fill_missing_days(
    daily_df: DataFrame, metrics: list[str], weekday_factor: Column, as_of: date
) -> DataFrame:
    """Fill missing days before ``as_of`` with zero metrics, forward-filling the last trading day's baseline.

    ``silence`` is the gap length weighted by the weekday factor, so closed weekdays do not count. ``silence_rate``
    is the region's gap frequency, counting each gap once regardless of its length.
    """
    region_window = Window.partitionBy("region")
    next_date = coalesce(
        lead("sales_date").over(region_window.orderBy("sales_date")), lit(as_of)
    )
    is_missing = col("offset") > 0
    all_days = (
        daily_df.withColumns(
            {
                "last_trade": col("sales_date"),
                "gap": datediff(next_date, "sales_date") - 1,
            }
        )
        .withColumn("offset", explode(sequence(lit(0), "gap")))
        .withColumn("sales_date", date_add("sales_date", "offset"))
        .withColumns(
            {name: when(is_missing, 0).otherwise(col(name)) for name in metrics}
        )
        .withColumn(
            "silence",
            F.sum(when(is_missing, weekday_factor)).over(
                Window.partitionBy("region", "last_trade")
            ),
        )
    )
    gap_count = count_if(~is_missing & (col("silence") >= 0.5)).over(region_window)
    return all_days.withColumn(
        "silence_rate",
        (gap_count + 1) / (count_if(~is_missing).over(region_window) + 2),
    )


def detect_revenue_anomalies(
    sales: DataFrame,
    as_of: date,
    since: date | None = None,
    threshold: float = 3.5,
    with_peaks: bool = False,
) -> DataFrame:
    """Return days before ``as_of`` when a region's revenue deviates from its baseline, with a ``suspected_cause``.

    ``misread_prices`` and ``doubled_load`` mark above-baseline days with misparsed or duplicated lines.
    ``missing_load`` marks days whose line count is ``threshold`` deviations below baseline, and ``lost_totals``
    days where only revenue is. The baseline uses trading days only, so every day of an outage is flagged, even if
    it is long or ongoing. ``with_peaks`` adds ``unexplained_peak`` for spikes with no evidence of a load error.

    The report starts at ``since`` if given, otherwise when each region began trading regularly. All window
    functions run over one row per region and day.
    """
    in_period = (col("order_date") < as_of) & (
        col("order_date") >= since if since else lit(True)
    )
    daily_df = materialize(_compute_daily_metrics(sales.filter(in_period)))
    metrics = [
        name for name in daily_df.columns if name not in ("region", "sales_date")
    ]
    daily_df = daily_df if since else _filter_since_opening(daily_df)
    weekday_factor = _weekday_factor(daily_df)
    daily_df = _with_baseline(
        _with_baseline(daily_df, "lines", weekday_factor), "revenue", weekday_factor
    )
    scored_df = _fill_missing_days(daily_df, metrics, weekday_factor, as_of)
    for metric in ("lines", "revenue"):
        expected = col(f"{metric}_level") * weekday_factor
        scored_df = scored_df.withColumns(
            {
                f"expected_{metric}": expected,
                f"{metric}_score": _robust_z_score(metric, weekday_factor),
            }
        )

    score = col("revenue_score")
    gap_rate = col("silence_rate")
    has_low_volume = col("lines_score") <= -threshold
    is_outage = (F.pow(gap_rate, "silence") < IMPROBABLE_GAP_THRESHOLD) & (
        weekday_factor > 0
    ) | (gap_rate <= RARE_GAP_THRESHOLD) & has_low_volume
    has_excess_duplicates = col("repeated_lines") >= greatest(
        col("lines") * EVIDENCE_SHARE, lit(MIN_REPEATS)
    )
    cause = (
        when(col("lines") == 0, when(is_outage, "missing_load"))
        .when((score > 1) & (col("misread_share") >= EVIDENCE_SHARE), "misread_prices")
        .when((score > 0) & has_excess_duplicates, "doubled_load")
        .when(
            has_low_volume
            | (score <= -threshold) & (col("lines") * 2 < col("expected_lines")),
            "missing_load",
        )
        .when(score <= -threshold, "lost_totals")
        .when((score >= threshold) & lit(with_peaks), "unexplained_peak")
    )
    return scored_df.select(
        "region",
        "sales_date",
        cause.alias("suspected_cause"),
        "revenue",
        F.round("expected_revenue", 2).alias("expected_revenue"),
        "revenue_score",
        "lines",
        "expected_lines",
        "lines_score",
        "repeated_lines",
        "misread_share",
    ).dropna(subset="suspected_cause")
