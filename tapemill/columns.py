"""Column groups and keys shared across the library."""

PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume")
FEATURES = ("daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility")

DAILY_KEY = ("ticker", "trade_date")
INTRADAY_SERIES = ("ticker", "bar_interval")
INTRADAY_KEY = (*INTRADAY_SERIES, "bar_ts")
TICK_ORDER = ("ts", "tick_id")
