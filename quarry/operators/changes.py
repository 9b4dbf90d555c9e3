"""Table changes expressed as set operations that return the new table contents.

Database procedures and triggers that update rows in place become functions from the old frame (and the
change's inputs) to the new frame, with a flag saying which rows changed. Writers store the result at a new
location; nothing overwrites its own input.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import windows

# Largest value a decimal(10,2) price can hold.
PRICE_CAP = "99999999.99"


def update_prices(books: DataFrame, genre_id: int, pct: str | float, price: str = "price") -> DataFrame:
    """Change one genre's prices by a percentage, rounded half away from zero to cents; flag updated rows."""
    hit = (F.col("genre_id") == F.lit(genre_id)) & F.col(price).isNotNull()
    pct_dec = F.lit(str(pct)).cast("decimal(12,4)")
    new = F.round(F.col(price) + F.col(price) * pct_dec / F.lit(100), 2).cast("decimal(10,2)")
    return books.withColumn(price, F.when(hit, new).otherwise(F.col(price))).withColumn("updated", hit)


def earliest_by(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(col).alias(out))


def backdate_join_dates(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Move a join date back to the customer's own earliest sale when that is earlier; NULL join dates stay."""
    first = earliest_by(sales.filter(F.col("sale_date").isNotNull()), "customer_id", "sale_date", "_first_sale")
    joined = customers.join(first, on="customer_id", how="left")
    moved = F.coalesce(F.col("_first_sale") < F.col("join_date"), F.lit(False))
    return joined.withColumns(
        {"join_date": F.when(moved, F.col("_first_sale")).otherwise(F.col("join_date")), "changed": moved}
    ).drop("_first_sale")


def sales_before_joining(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales strictly before the buyer's join date (equi-join with a residual date condition)."""
    c = customers.select("customer_id", "join_date")
    return sales.join(c, on=(sales["customer_id"] == c["customer_id"]) & (sales["sale_date"] < c["join_date"])).select(
        sales["sale_id"], sales["customer_id"], sales["sale_date"], c["join_date"]
    )


def rounded_mean_money(sum_cents: Column, count: Column) -> Column:
    """Mean of cent amounts rounded half away from zero to cents, exactly, in whole-number arithmetic."""
    s, n = sum_cents, count
    mag = F.call_function("div", F.abs(s) * 2 + n, n * 2)
    return F.when(n > 0, (F.when(s < 0, -mag).otherwise(mag).cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)"))


def audit_changes(
    before: DataFrame, edits: DataFrame, key: str, cols: Sequence[str], edit_id: str, at: str, by: str
) -> DataFrame:
    """One log row per changed column per edit, comparing each edit with the state just before it.

    The state before a customer's first edit is its row in ``before`` (all NULL when absent). Each customer's
    states are put in order and compared with the previous one through :func:`windows.ordered_lag`, which
    stays balanced when one customer has most of the edits.
    """
    state = F.struct(*[F.col(c) for c in cols]).alias("_state")
    base = before.join(edits.select(key).distinct(), on=key, how="left_semi").select(
        key, F.lit(0).alias("_seq"), F.lit(None).cast("timestamp_ntz").alias("_at"),
        F.lit(None).cast("bigint").alias("_edit"), state, F.lit(None).cast("string").alias("_by"),
    )
    changes = edits.dropDuplicates([edit_id]).select(
        key, F.lit(1).alias("_seq"), F.col(at).alias("_at"), F.col(edit_id).alias("_edit"), state, F.col(by).alias("_by")
    )
    lagged = windows.ordered_lag(base.unionByName(changes), [key], ["_seq", "_at", "_edit"], "_state", "_prev")
    lagged = lagged.filter(F.col("_seq") == 1)
    diffs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_prev")[c].alias("old_value"),
                F.col("_state")[c].alias("new_value"),
            )
            for c in cols
        ]
    )
    changed = F.filter(diffs, lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    return lagged.select(
        key, F.col("_edit").alias(edit_id), F.inline(changed), F.col("_at").alias(at), F.col("_by").alias(by)
    )


def raises_that_matter(factor: str, cap: str) -> int:
    """After how many raises every price is past the cap or no longer changes.

    Rounding keeps prices in order, so the slowest is the smallest one that a raise still moves; a factor below
    1 takes longest from the cap down.
    """
    rate, most, cent = Decimal(factor), Decimal(cap), Decimal("0.01")
    price = most if rate < 1 else (Decimal("0.005") / (rate - 1)).quantize(cent, ROUND_CEILING) if rate > 1 else Decimal(0)
    steps = 1
    while price <= most and (after := (price * rate).quantize(cent, ROUND_HALF_UP)) != price:
        price, steps = after, steps + 1
    return steps


def compound_raises(price: Column, steps: Column, factor: str = "1.10", cap: str = PRICE_CAP) -> Column:
    """Apply ``steps`` raises by ``factor``, rounding to cents at every step; NULL once a step passes the cap.

    Raises beyond :func:`raises_that_matter` change nothing, so no more are folded over.
    """
    bounded = F.least(steps, F.lit(raises_that_matter(factor, cap))).cast("int")
    start = price.cast("decimal(20,2)")
    factor_dec = F.lit(factor).cast("decimal(4,2)")
    cap_dec = F.lit(cap).cast("decimal(20,2)")

    def step(acc, _):
        nxt = F.round(acc * factor_dec, 2).cast("decimal(20,2)")
        return F.when(acc.isNull() | (F.abs(nxt) > cap_dec), F.lit(None).cast("decimal(20,2)")).otherwise(nxt)

    return F.aggregate(F.array_repeat(F.lit(1), bounded), start, step)


def reprice_by_volume(books: DataFrame, sales: DataFrame, every: int = 10, factor: str = "1.10") -> DataFrame:
    """Raise a book's price by ``factor`` for each full ``every`` sale rows, compounding with rounding."""
    counts = sales.groupBy("book_id").agg(F.count(F.lit(1)).alias("sale_rows"))
    joined = books.select("book_id", "price").join(counts, on="book_id", how="left").fillna({"sale_rows": 0})
    raises = F.floor(F.col("sale_rows") / F.lit(every)).cast("bigint")
    raised = compound_raises(F.col("price"), raises, factor)
    return joined.select(
        "book_id",
        F.col("price").alias("old_price"),
        raised.cast("decimal(10,2)").alias("new_price"),
        F.col("sale_rows").cast("bigint").alias("sale_rows"),
        raises.alias("raises"),
        (F.col("price").isNotNull() & raised.isNull()).alias("overflow"),
    )


def flag_before(df: DataFrame, col: str, cutoff, flag: str) -> DataFrame:
    """``flag`` is true when ``col`` is strictly before ``cutoff``; NULL dates stay false."""
    return df.withColumn(flag, F.coalesce(F.col(col) < F.lit(str(cutoff)).cast("date"), F.lit(False)))


def table_as_of(history: DataFrame, loaded_at: str, at) -> DataFrame:
    """Rows loaded at or before ``at`` (an appended history)."""
    return history.filter(F.col(loaded_at) <= F.lit(str(at)).cast("timestamp_ntz"))


def changes_since(history: DataFrame, loaded_at: str, since) -> DataFrame:
    """Rows loaded after the consumer's offset ``since``."""
    return history.filter(F.col(loaded_at) > F.lit(str(since)).cast("timestamp_ntz"))
