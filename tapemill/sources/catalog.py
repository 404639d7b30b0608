"""Names under which SQL users find the serving table.

- ``stock_features``: the table itself.
- ``latest_stock_data``: the newest row of every ticker.
- ``daily_market_summary``: one row of market-wide figures per day.
- ``get_ticker_data(ticker, start_date, end_date)``: a table function for one ticker's rows, both ends included.
"""

from pyspark.sql import DataFrame

from tapemill.columns import BAR_VALUES, FEATURES
from tapemill.operators.lookups import latest_per_ticker
from tapemill.operators.market import daily_summary

_RANGE_FUNCTION_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_ticker_data(symbol STRING, start_date DATE, end_date DATE)
RETURNS TABLE
RETURN SELECT trade_date, {", ".join((*BAR_VALUES, *FEATURES))}
       FROM stock_features
       WHERE ticker = symbol AND trade_date BETWEEN start_date AND end_date
"""

_SUMMARY_VIEWS = {
    "latest_stock_data": latest_per_ticker,
    "daily_market_summary": daily_summary,
}


def register_view(served: DataFrame, name: str) -> DataFrame:
    """Offer one summary of the serving table as a view of the session, and return its rows."""
    summary = _SUMMARY_VIEWS[name](served)
    summary.createOrReplaceTempView(name)
    return summary


def register_views(served: DataFrame) -> None:
    """Offer the serving table and all its summaries."""
    served.createOrReplaceTempView("stock_features")
    for name in _SUMMARY_VIEWS:
        register_view(served, name)


def register_range_function(served: DataFrame) -> None:
    """Offer ``get_ticker_data``. Catalyst turns a lateral call for many tickers into one join."""
    served.createOrReplaceTempView("stock_features")
    served.sparkSession.sql(_RANGE_FUNCTION_DDL)
