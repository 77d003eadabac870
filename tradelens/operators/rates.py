"""FX rates: gap filling and conversion of document values to USD and NIS.

Rates are NIS per USD and per EUR, one row per calendar date, so the filled table is
bounded by the calendar (365 rows a year) and is always broadcast to the facts it prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numeric import safe_div


def fill_fx_rates(rates: DataFrame) -> DataFrame:
    """Replace every 0 or null rate by the last earlier positive one (0 before the first).

    Absent dates stay absent.  USD and EUR fill independently.  The window is global but
    runs over a table of one row per calendar date.
    """
    w = Window.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    out = rates.where(F.col("rate_date").isNotNull())
    for c in ("usd_rate", "eur_rate"):
        usable = F.when(F.col(c) > 0, F.col(c))
        out = out.withColumn(c, F.coalesce(F.last(usable, ignorenulls=True).over(w), F.lit(0)).cast("decimal(18,4)"))
    return out.select("rate_date", "usd_rate", "eur_rate")


def currency_kind(currency: Column) -> Column:
    """'$' is USD, 'Eur' is EUR, anything else (null too) is NIS."""
    return F.when(currency == "$", F.lit("USD")).when(currency == "Eur", F.lit("EUR")).otherwise(F.lit("NIS"))


def to_usd(value: Column, kind: Column, usd: Column, eur: Column) -> Column:
    return (
        F.when(kind == "USD", value)
        .when(kind == "EUR", safe_div(value * eur, usd))
        .otherwise(safe_div(value, usd))
    )


def to_nis(value: Column, kind: Column, usd: Column, eur: Column) -> Column:
    return F.when(kind == "USD", value * usd).when(kind == "EUR", value * eur).otherwise(value)


def with_rates(df: DataFrame, filled_rates: DataFrame, date_col: str, prefix: str = "fx") -> DataFrame:
    """Attach the filled USD and EUR rates of ``date_col`` as ``{prefix}_usd`` / ``{prefix}_eur``."""
    r = filled_rates.select(
        F.col("rate_date").alias(f"{prefix}_date"),
        F.col("usd_rate").alias(f"{prefix}_usd"),
        F.col("eur_rate").alias(f"{prefix}_eur"),
    )
    return df.join(F.broadcast(r), F.col(date_col) == F.col(f"{prefix}_date"), "left").drop(f"{prefix}_date")


def convert_values(
    df: DataFrame,
    filled_rates: DataFrame,
    date_col: str,
    value: Column,
    currency_col: str = "currency",
    usd_col: str = "value_usd",
    nis_col: str = "value_nis",
) -> DataFrame:
    """Add USD and NIS amounts of ``value`` (in the row's currency) at the rates of ``date_col``."""
    out = with_rates(df, filled_rates, date_col, "_cv")
    kind = currency_kind(F.col(currency_col))
    u, e = F.col("_cv_usd"), F.col("_cv_eur")
    out = out.withColumn(usd_col, to_usd(value, kind, u, e)).withColumn(nis_col, to_nis(value, kind, u, e))
    return out.drop("_cv_usd", "_cv_eur")


def convert_currency(deliveries: DataFrame, filled_rates: DataFrame) -> DataFrame:
    """Delivery values (price x tons) in USD and NIS at the filled rates of the delivery date."""
    d = deliveries.withColumn("value", F.col("price") * F.col("tons"))
    out = convert_values(d, filled_rates, "delivery_date", F.col("value"))
    values = [F.col(c).cast("decimal(18,4)").alias(c) for c in ("value", "value_usd", "value_nis")]
    return out.select("delivery_id", "delivery_date", "currency", *values)
