"""The monthly history: computed monthly rows merged over the archive.

The history ``H`` holds one row per customer and month-end: the computed row
where the loan records have one, else the archived row. A computed row's
month-over-month ratios (d149 exposure, d150 amount paid) divide by the
customer's H row at the previous calendar month-end, archived or computed;
archived rows keep their stored ratios.

Everything is done in one window pass partitioned by customer and ordered
by month: no join. After the monthly aggregation a customer has at most one
computed row per month, so even the largest customer is a short partition.
The pass also leaves helper columns for the trailing-window features:

* ``_idx``  month index (``year * 12 + month``);
* ``_src``  0 for computed rows, 1 for archived ones;
* ``_g``    LTV growth against the previous calendar month's row;
* ``_prev_marker`` month index of the latest earlier row with d149 >= 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import DEFAULT_RULES, Rules, month_index, ratio
from arrears.sources.schemas import MONTHLY_COLUMNS

HELPERS = ["_idx", "_src", "_g", "_prev_marker"]

# When the archive holds different rows for one customer and month, the row
# with the largest exposure wins, then amount paid, loan age, record balance and
# the other columns in published order: only equal rows are interchangeable.
FIRST_PREFERENCE = ("d1_d4", "d123_d126", "d9", "d155")
PREFERENCE = (*FIRST_PREFERENCE, *(c for c in MONTHLY_COLUMNS[2:] if c not in FIRST_PREFERENCE))


def _preference() -> list:
    return [F.col(c).desc_nulls_last() for c in PREFERENCE]


def _by_customer(by: tuple[str, ...] = ()) -> Window:
    return Window.partitionBy("customer_id", *by).orderBy("_idx", "_src", *_preference())


def one_row_per_key(stored: DataFrame) -> DataFrame:
    """Stored monthly rows with a customer id, one per customer and month
    (exact repeats collapse; conflicting rows follow PREFERENCE)."""
    w = Window.partitionBy("customer_id", "snapshot_date").orderBy(*_preference())
    return (stored.where(F.col("customer_id").isNotNull())
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n"))


def merge_history(computed: DataFrame, archive: DataFrame, rules: Rules = DEFAULT_RULES,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """H with helper columns. ``computed`` is ``monthly_base`` output
    (ratios NULL); ``archive`` holds stored monthly rows with a customer id.
    Both have the columns ``by`` when several versions of H are built side by side."""
    rows = (computed.select(*MONTHLY_COLUMNS, *by).withColumn("_src", F.lit(0))
            .unionByName(archive.select(*MONTHLY_COLUMNS, *by).withColumn("_src", F.lit(1)))
            .withColumn("_idx", month_index("snapshot_date")))
    w = _by_customer(by)
    # A computed row sorts before an archived row of the same month, and
    # archived rows of one month sort by PREFERENCE: keep the first row.
    rows = rows.withColumn("_dup", F.lag("_idx").over(w) == F.col("_idx"))
    rows = rows.where(F.col("_dup").isNull() | ~F.col("_dup")).drop("_dup")

    has_prev = F.lag("_idx").over(w) == F.col("_idx") - 1

    def prev(c: str):
        """The customer's value at the previous calendar month, else NULL."""
        return F.when(has_prev, F.lag(c).over(w))

    computed_row = F.col("_src") == 0
    rows = rows.withColumns({
        "d149": F.when(computed_row, ratio("d1_d4", prev("d1_d4"), rules.replace_zero)).otherwise(F.col("d149")),
        "d150": F.when(computed_row, ratio("d123_d126", prev("d123_d126"), rules.replace_zero)).otherwise(F.col("d150")),
        "_g": rules.growth_rate(F.col("ltv_ratio"), prev("ltv_ratio")),
    })
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(
        "_prev_marker", F.last(F.when(F.col("d149") >= 1, F.col("_idx")), ignorenulls=True).over(earlier))
    return rows


def merge_monthly_history(computed: DataFrame, archive: DataFrame) -> DataFrame:
    """The stored monthly history after upserting ``computed`` over ``archive``."""
    return merge_history(computed, archive).select(*MONTHLY_COLUMNS)


def month_over_month(history: DataFrame) -> DataFrame:
    """d149/d150 of the computed rows of a history built by ``merge_history``."""
    return history.where(F.col("_src") == 0).select("customer_id", "snapshot_date", "d149", "d150")
