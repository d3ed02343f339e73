"""Gold layer: monthly aggregates at the city, neighborhood and segment grains.

Medians are non-additive, so each table is computed from sales, never from another gold table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint

from deedflow import schemas
from deedflow.functions.display import UNKNOWN_GROUP
from deedflow.functions.numbers import ratio
from deedflow.functions.text import surrogate_key
from deedflow.operators.distributions import (
    count_values,
    unpivot_values,
    summarize_counts,
    summarize_materialized,
)
from deedflow.operators.joins import drop_matching
from deedflow.operators.series import with_period_change
from deedflow.sources.folders import Materializer

NEIGHBORHOOD = "bairro_normalized"
MONTH = "month_year"
PROPERTY_USE = "uso_desc"
PRICE = "valor_transacao"
PRICE_PER_M2 = "price_per_m2"
SALES_COUNT = "transaction_count"
TOTAL_VALUE = "total_value_brl"
MEDIAN_PRICE = "kpi_median_price"
MEDIAN_PER_M2 = "kpi_median_price_per_m2"
MEAN_PER_M2 = "kpi_avg_price_per_m2"
CITY_MEAN_PER_M2 = "avg_price_per_m2"
PRICE_CHANGE = "kpi_mom_price_change_pct"
PER_M2_CHANGE = "kpi_mom_price_per_m2_change_pct"

# Maps each month-over-month change column to the median column it is computed from.
CHANGE_COLUMNS = {PRICE_CHANGE: MEDIAN_PRICE, PER_M2_CHANGE: MEDIAN_PER_M2}


@dataclass(frozen=True)
class GoldModel:
    """A gold table definition that supports full builds and incremental updates.

    The first column in ``layout`` must be the surrogate key, and ``keys`` must end with the month.
    """

    layout: schemas.TableSchema
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    changes: Mapping[str, str] = field(default_factory=dict)

    def build(self, sales: DataFrame, built_at: datetime) -> DataFrame:
        """Build the full table from sales containing the model's key and measure columns."""
        return self.from_counts(self.count_prices(sales), built_at)

    def from_stored(
        self, sales: DataFrame, built_at: datetime, materialize: Materializer
    ) -> DataFrame:
        """Build the table with far fewer shuffles than :meth:`build`.

        Use this when ``sales`` is cheap to scan repeatedly.
        """
        return self._finish(
            aggregate_price_metrics(self.list_prices(sales), self.keys, materialize),
            built_at,
        )

    def count_prices(self, sales: DataFrame) -> DataFrame:
        """Count the occurrences of each price per group."""
        return count_prices(sales, self.keys, self.measures)

    def list_prices(self, sales: DataFrame) -> DataFrame:
        """Unpivot prices to the :meth:`count_prices` format with frequency 1, without a shuffle."""
        return unpivot_values(
            _fill_null_group_keys(sales, self.keys), self.keys, self.measures
        )

    def from_counts(self, counts: DataFrame, built_at: datetime) -> DataFrame:
        """Build the full table from the price counts of all groups."""
        return self._finish(aggregate_price_metrics(counts, self.keys), built_at)

    def restate(
        self,
        current: DataFrame,
        stale_keys: DataFrame,
        counts: DataFrame,
        built_at: datetime,
        materialize: Materializer,
    ) -> DataFrame:
        """Return the full table with stale groups recomputed from their materialized price counts.

        ``stale_keys`` holds values of one or more key columns. Stale groups without counts are
        dropped. All month-over-month changes are recomputed, because a restated month is the
        baseline for the following month.
        """
        unchanged_rows = drop_matching(current, stale_keys, stale_keys.columns)
        recomputed_rows = aggregate_price_metrics(counts, self.keys, materialize)
        return self._finish(
            unchanged_rows.unionByName(recomputed_rows, allowMissingColumns=True),
            built_at,
        )

    def _finish(self, aggregates: DataFrame, built_at: datetime) -> DataFrame:
        metadata_cols = {
            next(iter(self.layout)): surrogate_key(*self.keys),
            "created_at": lit(built_at),
        }
        with_changes = with_period_change(
            aggregates, self.keys[:-1], MONTH, self.changes
        )
        return with_changes.withColumns(metadata_cols).select(*self.layout)


# Per month: sales count, total value, median price, and median and mean price per square meter.
MONTHLY = GoldModel(schemas.MONTHLY, (MONTH,), (PRICE, PRICE_PER_M2))

# Per neighborhood and month: both medians and their change since the previous month with sales.
RANKING = GoldModel(
    schemas.RANKING, (NEIGHBORHOOD, MONTH), (PRICE, PRICE_PER_M2), CHANGE_COLUMNS
)

# Per neighborhood, use and month: median and mean price per square meter. Excludes land-only sales.
SEGMENTS = GoldModel(
    schemas.SEGMENTS, (NEIGHBORHOOD, PROPERTY_USE, MONTH), (PRICE_PER_M2,)
)

MODELS = {"monthly": MONTHLY, "ranking": RANKING, "segments": SEGMENTS}


def count_prices(
    sales: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each price per group. Null keys, except month, become ``UNKNOWN``."""
    return count_values(_fill_null_group_keys(sales, keys), keys, measures)


def aggregate_price_metrics(
    counts: DataFrame, keys: Sequence[str], materialize: Materializer | None = None
) -> DataFrame:
    """Compute each group's published metrics for the measures in :func:`count_prices` output.

    Pass ``materialize`` to avoid most shuffles when ``counts`` is cheap to scan repeatedly.
    """
    measures = [name for name in (PRICE, PRICE_PER_M2) if name in counts.columns]
    sums = {}
    metrics = {SALES_COUNT: col(f"{measures[0]}_count")}
    if PRICE in measures:
        sums["price_sum"] = col(PRICE)
        metrics[TOTAL_VALUE] = col("price_sum").cast(schemas.MONTHLY[TOTAL_VALUE])
        metrics[MEDIAN_PRICE] = col(f"{PRICE}_median")
    if PRICE_PER_M2 in measures:
        # Sum whole cents to avoid floating-point error, so the mean is independent of row order.
        sums["per_m2_cents"] = rint(col(PRICE_PER_M2) * 100)
        mean = ratio(col("per_m2_cents") / 100, col(f"{PRICE_PER_M2}_count"))
        metrics[MEDIAN_PER_M2] = col(f"{PRICE_PER_M2}_median")
        metrics[MEAN_PER_M2] = metrics[CITY_MEAN_PER_M2] = mean
    if materialize:
        summary = summarize_materialized(counts, keys, measures, sums, materialize)
    else:
        summary = summarize_counts(counts, keys, measures, sums)
    return summary.withColumns(metrics).select(*keys, *metrics)


def _fill_null_group_keys(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sales.fillna(UNKNOWN_GROUP, [key for key in keys if key != MONTH])
