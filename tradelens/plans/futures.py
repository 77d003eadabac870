"""Open basis tons valued at the futures market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start


def latest_quotes(quotes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per item and contract month the latest quote up to as_of, and the latest that carries a price.

    Of quotes of one day the highest counts.  ``priced`` falls back to ``latest`` where no quote has a price.
    """
    quote = F.struct("quote_date", F.col("price").alias("futures_price"))
    known = quotes.where(F.col("quote_date") <= F.lit(settings.as_of))
    return known.groupBy("item_id", month_start("contract_month").alias("contract_month")).agg(
        F.max(quote).alias("latest"), F.coalesce(F.max(F.when(F.col("price") != 0, quote)), F.max(quote)).alias("priced")
    )


def basis_at_futures(latest_flat: DataFrame, purchase_flat: DataFrame, quotes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sales orders and purchase lines with open basis tons, at the futures quote of their month plus premium.

    Purchases look for the latest quote with a price, sales take the latest as it is.
    Documents without a quote or month stay, without a value.
    """
    found = latest_quotes(quotes, settings)

    def side(name: str, rows: DataFrame, doc: str, line, month: str, quote: str) -> DataFrame:
        rows = rows.where("basis_tons > 0").select(
            F.lit(name).alias("side"),
            F.col(doc).alias("doc_id"),
            line.cast("bigint").alias("line_id"),
            "item_id",
            month_start(month).alias("contract_month"),
            "basis_tons",
            "premium",
        )
        quoted = found.select("item_id", "contract_month", f"{quote}.*")
        return rows.join(quoted, ["item_id", "contract_month"], "left")

    sales = side("sale", latest_flat, "order_id", F.lit(0), "supply_date", "latest")
    purchases = side("purchase", purchase_flat, "purchase_id", F.col("line_id"), "futures_month", "priced")
    price = F.when(F.col("futures_price") != 0, F.col("futures_price"))
    value = F.col("basis_tons") * (price + F.coalesce("premium", F.lit(0)))
    return (
        sales.unionByName(purchases)
        .select(
            "side", "doc_id", "line_id", "item_id", "contract_month", "basis_tons", "premium", "quote_date", "futures_price",
            value.cast("decimal(18,4)").alias("open_value"),
        )
        .distinct()
    )
