"""Convert USD prices to INR with an as-of join on the exchange rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.columns import PRICES
from tapemill.functions.numeric import is_finite

# Ticker suffixes of the two Indian exchanges. All other tickers are quoted in USD.
RUPEE_SUFFIXES = (".NS", ".BO")


def is_usd_ticker(ticker: Column | str = "ticker") -> Column:
    """Return a predicate for tickers quoted in USD, whose prices need conversion."""
    return ~F.array_contains(
        F.array(*(F.endswith(ticker, F.lit(suffix)) for suffix in RUPEE_SUFFIXES)), True
    )


def convert_to_rupees(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Multiply USD prices by the latest rate as of their trade date, and add ``currency`` and ``fx_rate``.

    Bars that predate all rates are backfilled from their ticker's first bar with a rate. A ticker with
    no such bar keeps its prices and is marked 'USD'.

    The as-of join is an equi-join on a forward-filled rate table. That table has one row per day
    regardless of the number of bars, so it is broadcast and the join does not shuffle the bars.
    """
    quotes = rates.filter(is_finite("rate"))
    last_quote_date = quotes.agg(F.max("rate_date")).scalar()
    keyed_bars = bars.withColumn(
        "rate_date", F.when(is_usd_ticker(), F.least("trade_date", last_quote_date))
    )
    joined = keyed_bars.join(
        F.broadcast(_forward_fill_rates(quotes)), "rate_date", "left"
    )

    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    unbounded_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_rates = joined.withColumn(
        "fx_rate",
        F.coalesce("rate", F.first("rate", ignorenulls=True).over(unbounded_window)),
    )
    currency = F.when(is_usd_ticker() & F.isnull("fx_rate"), "USD").otherwise("INR")
    converted = with_rates.withColumns(
        {name: F.expr(f"{name} * coalesce(fx_rate, 1)") for name in PRICES}
    )
    return converted.select(*bars.columns, currency.alias("currency"), "fx_rate")


def find_repriced_earlier_bars(
    bars: DataFrame, changes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the first trade date of each ticker whose changes can also affect prices before ``restate_from``.

    This applies to USD tickers whose bars before the change all predate the first rate, since the change
    may determine which rate they are backfilled with.
    """
    first_quote_date = rates.filter(is_finite("rate")).agg(F.min("rate_date")).scalar()
    earlier_bars = (
        bars.filter(is_usd_ticker())
        .join(changes, "ticker")
        .filter("trade_date < restate_from")
    )
    date_ranges = earlier_bars.groupBy("ticker").agg(
        F.min("trade_date").alias("trade_date"), F.max("trade_date").alias("last")
    )
    return date_ranges.filter(F.col("last") < first_quote_date).drop("last")


def find_tickers_without_rate(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Return USD tickers with no as-of rate for any bar, whose backfill rate therefore depends on later bars."""
    first_quote_date = rates.filter(is_finite("rate")).agg(F.min("rate_date")).scalar()
    last_trade_dates = (
        bars.filter(is_usd_ticker())
        .groupBy("ticker")
        .agg(F.max("trade_date").alias("last"))
    )
    return last_trade_dates.filter(
        F.coalesce(F.col("last") < first_quote_date, F.lit(True))
    ).select("ticker")


def _forward_fill_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill rates to every calendar day from the first quote to the last."""

    def expand_quote(quote: Column, index: Column) -> Column:
        last_day = F.coalesce(
            F.date_sub(F.get("quotes", index + 1)["rate_date"], 1), quote["rate_date"]
        )
        return F.struct(
            F.sequence(quote["rate_date"], last_day).alias("days"),
            quote["rate"].alias("rate"),
        )

    sorted_quotes = quotes.agg(
        F.sort_array(F.collect_list(F.struct("rate_date", "rate"))).alias("quotes")
    )
    return sorted_quotes.select(F.inline(F.transform("quotes", expand_quote))).select(
        F.explode("days").alias("rate_date"), "rate"
    )
