"""Cleaning: fills, NULL rules, dedupe, and the listing cleaning policies used by the load pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import categories, dates, numeric
from quarry.operators.joins import join_null_safe


def nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: numeric.nan_to_null(c) for c in cols})


def fill_with_min(df: DataFrame, col: str, by: Sequence[str] = (), flag: str | None = None) -> DataFrame:
    """Missing values take the column's minimum, over all rows or per ``by`` group.

    The minimum is one partial aggregate, used as a scalar subquery or, per group, joined back, so a hot group
    never gathers its rows in one task. An all-missing column (or group) stays missing.
    """
    if by:
        mins = df.groupBy(*by).agg(F.min(col).alias("_fill_min"))
        out = join_null_safe(df, mins, by)
    else:
        out = df.withColumn("_fill_min", df.agg(F.min(col)).scalar())
    if flag:
        out = out.withColumn(flag, F.col(col).isNull() & F.col("_fill_min").isNotNull())
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_fill_min"))).drop("_fill_min")


def order_columns(df: DataFrame, first: Sequence[str], exclude: Sequence[str] = ()) -> list[Column]:
    """``first`` then every other column left to right, each ascending with NULLs first."""
    rest = [c for c in df.columns if c not in set(first) | set(exclude)]
    return [F.col(c).asc_nulls_first() for c in [*first, *rest]]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs match each other): the first by ``order``.

    ``row_number() == 1`` lets Catalyst insert a partial group limit before the shuffle, so repeated keys are
    collapsed map-side and a hot key does not travel whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


LISTING_KEY = ("host_id", "latitude", "longitude", "room_type", "price")


def dedupe_listings(df: DataFrame, arrival: Sequence[str] = ("file_time", "file_name")) -> DataFrame:
    """One row per (host_id, latitude, longitude, room_type, price); the earliest-arriving file wins, then the
    smallest id, then the smallest remaining columns left to right."""
    order = order_columns(df, [*arrival, "id"], exclude=LISTING_KEY)
    return keep_first(df, LISTING_KEY, order)


def has_coordinates(df: DataFrame) -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


@dataclass(frozen=True)
class CleaningPolicy:
    """How one load pipeline treats listing rows.

    ``date_fill``: None (a missing or unreadable date stays NULL), 'epoch' (1970-01-01) or 'min' (the earliest
    readable date). ``fill_from`` says which rows the minimum is taken over: 'kept' (after the price and
    coordinate filters), 'priced' (after the price filter only) or 'all' (every input row); ``fill_scope``
    takes it per group (per file, say) instead of over everything.
    """

    keep_null_price: bool = False
    date_fill: str | None = "min"
    fill_from: str = "kept"
    fill_scope: tuple[str, ...] = ()
    fill_availability: bool = False
    date_column: str = "last_review"
    flag_imputed: str | None = None


PRESETS = {
    # streaming ingest with history dedupe: epoch for missing dates in a new column, availability filled
    "incremental": CleaningPolicy(date_fill="epoch", fill_availability=True, date_column="last_review_date"),
    # scheduled per-file batch load: each file's earliest date, taken before rows without coordinates go
    "batch": CleaningPolicy(date_fill="min", fill_from="priced", fill_scope=("file_name",)),
    # per-file load into a constrained table: each file's earliest date over its kept rows
    "per_file": CleaningPolicy(date_fill="min", fill_scope=("file_name",)),
    # layered bronze/silver: earliest date over all silver rows, imputed rows flagged
    "layered": CleaningPolicy(date_fill="min", flag_imputed="date_imputed"),
    # declared tables with expectations: earliest date over all of bronze
    "expectations": CleaningPolicy(date_fill="min", fill_from="all"),
    # staged warehouse load: NULL prices survive, missing dates become 1970-01-01
    "staged": CleaningPolicy(keep_null_price=True, date_fill="epoch"),
    # silver stream: dates parsed only; the stream fills them from the minimum seen so far
    "stream": CleaningPolicy(date_fill=None),
}


def _fill_min_from(target: DataFrame, source: DataFrame, col: str, scope, flag) -> DataFrame:
    """Fill ``col`` in ``target`` with the minimum of ``col`` over ``source`` (overall or per scope group).

    Scopes are files: their minima are few against the rows, so they are broadcast."""
    if scope:
        mins = source.groupBy(*scope).agg(F.min(col).alias("_fill_min"))
        out = join_null_safe(target, F.broadcast(mins), scope)
    else:
        out = target.withColumn("_fill_min", source.agg(F.min(col)).scalar())
    if flag:
        out = out.withColumn(flag, F.col(col).isNull() & F.col("_fill_min").isNotNull())
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_fill_min"))).drop("_fill_min")


def clean_listings(df: DataFrame, policy: CleaningPolicy) -> DataFrame:
    """Apply a cleaning policy: price and coordinate filters, review-rate fill, date parsing and filling.

    Dates are read with :func:`dates.iso_date`; rows whose text is unreadable count as missing here (jobs that
    must fail on them check first). The minimum used for filling is one aggregate joined back, never a window.
    """
    col = policy.date_column
    parsed = dates.iso_date("last_review")
    if policy.date_fill == "epoch":
        parsed = F.coalesce(parsed, F.lit("1970-01-01").cast("date"))
    fills = {"reviews_per_month": 0.0}
    if policy.fill_availability:
        fills["availability_365"] = 0
    typed = df.fillna(fills).withColumn(col, parsed)
    if col != "last_review":
        typed = typed.drop("last_review")
    price_ok = F.col("price") > 0
    if policy.keep_null_price:
        price_ok = price_ok | F.col("price").isNull()
    priced = typed.filter(price_ok)
    kept = priced.filter(has_coordinates(priced))
    if policy.date_fill != "min":
        return kept
    source = {"kept": kept, "priced": priced, "all": typed}[policy.fill_from]
    return _fill_min_from(kept, source, col, policy.fill_scope, policy.flag_imputed)


def prepare_listings(df: DataFrame) -> DataFrame:
    """Analysis preparation: names filled, price and stay categories added, zero prices blanked (category kept)."""
    return (
        df.fillna({"name": "Unknown", "host_name": "Unknown"})
        .withColumn("price_category", categories.price_category("price"))
        .withColumn("length_of_stay_category", categories.stay_category("minimum_nights"))
        .withColumn("price", F.when(F.col("price") != 0, F.col("price")))
        .withColumn("reviews_per_month", numeric.nan_to_null("reviews_per_month"))
    )


def analysis_prices(df: DataFrame) -> DataFrame:
    """The analysis view of prices: exactly 0 counts as missing (prices are whole numbers, so no NaN)."""
    return df.withColumn("price", F.when(F.col("price") != 0, F.col("price")))
