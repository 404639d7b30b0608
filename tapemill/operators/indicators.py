"""Technical indicators. Windows are measured in rows, not days, and all computation runs in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.columns import INTRADAY_SERIES
from tapemill.functions.numeric import integer_divide
from tapemill.operators.decay import Decay, memory, with_decayed_sums
from tapemill.operators.groups import OrderedGroups, apply_over_groups
from tapemill.operators.keyed import top_n_per_group
from tapemill.settings import DAILY_INDICATORS, INTRADAY_INDICATORS, IndicatorConfig

# The default chart smoothing window is a quarter of the row count, clamped to these bounds.
MIN_CHART_WINDOW = 3
MAX_CHART_WINDOW = 20


def compute_daily_indicators(bars: DataFrame, config: IndicatorConfig) -> DataFrame:
    """Add indicators to cleaned daily bars. One bar per day keeps each series small, so none is segmented."""
    return add_indicators(
        OrderedGroups(bars, ["ticker"], ["trade_date"]), config
    ).to_frame()


def compute_daily_features(
    bars: DataFrame, config: IndicatorConfig = DAILY_INDICATORS
) -> DataFrame:
    """Compute daily indicators and drop the warm-up rows where any indicator is undefined."""
    return compute_daily_indicators(bars, config).dropna(subset=config.columns)


def intraday_features(
    bars: DataFrame, config: IndicatorConfig = INTRADAY_INDICATORS
) -> DataFrame:
    """Compute feature rows per ticker and interval. Windows span trading sessions."""
    features_df = apply_over_groups(
        bars, INTRADAY_SERIES, ["bar_ts"], lambda series: add_indicators(series, config)
    )
    return features_df.dropna(subset=config.columns)


def resume_intraday_indicators(bars: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Incrementally compute intraday indicators for the bars after each listed series' checkpoint.

    A checkpoint (the ``mark`` column) holds everything needed to resume from a bar: the smoothing state and
    ``lead_from``, the earliest bar the rolling windows still need. Earlier bars may be omitted from the input.
    A series with a null checkpoint starts from scratch. The output has a checkpoint per bar and includes warm-up rows.
    """
    seeded_df = _seed_from_checkpoint(
        bars.join(checkpoints, list(INTRADAY_SERIES)), "bar_ts", INTRADAY_INDICATORS
    )
    indicators_df = apply_over_groups(
        seeded_df,
        INTRADAY_SERIES,
        ["bar_ts"],
        lambda series: add_indicators(series, INTRADAY_INDICATORS, resumed=True),
    )
    return _select_new_with_checkpoints(
        indicators_df, bars.columns, "bar_ts", INTRADAY_INDICATORS
    )


def resume_daily_indicators(
    bars: DataFrame, checkpoints: DataFrame | None, config: IndicatorConfig
) -> DataFrame:
    """Incrementally compute daily indicators. A ticker without a checkpoint starts from scratch."""
    if checkpoints is None:
        state = ", ".join(f"{name}: double" for name in _state_names(config))
        input_df = bars.withColumn(
            "mark",
            F.lit(None).cast(f"struct<trade_date: date, lead_from: date, {state}>"),
        )
    else:
        input_df = bars.join(checkpoints.select("ticker", "mark"), "ticker", "left")
    series = OrderedGroups(
        _seed_from_checkpoint(input_df, "trade_date", config),
        ["ticker"],
        ["trade_date"],
    )
    indicators_df = add_indicators(series, config, resumed=True).to_frame()
    return _select_new_with_checkpoints(
        indicators_df, bars.columns, "trade_date", config
    )


def _state_names(config: IndicatorConfig) -> list[str]:
    return [*(name.removeprefix("_") for name in _decayed_sum_specs(config)), "rsi"]


def _seed_from_checkpoint(
    df: DataFrame, time_column: str, config: IndicatorConfig
) -> DataFrame:
    """Keep the bars still needed and seed the decayed sums: zero before the checkpoint, the saved state at it."""
    checkpoint, (*sum_names, _) = F.col("mark"), _state_names(config)
    at_checkpoint = F.col(time_column) == checkpoint[time_column]
    before_checkpoint = F.col(time_column) < checkpoint[time_column]
    seeds = {
        f"_{name}": F.when(at_checkpoint, checkpoint[name]).when(before_checkpoint, 0.0)
        for name in sum_names
    }
    seeds |= {
        "_rsi": F.when(at_checkpoint, checkpoint.rsi),
        "is_new": checkpoint.isNull() | (F.col(time_column) > checkpoint[time_column]),
    }
    return (
        df.filter(checkpoint.isNull() | (F.col(time_column) >= checkpoint.lead_from))
        .withColumns(seeds)
        .drop("mark")
    )


def _select_new_with_checkpoints(
    df: DataFrame, columns: Sequence[str], time_column: str, config: IndicatorConfig
) -> DataFrame:
    sums_sql = "".join(f"_{name} AS {name}, " for name in _state_names(config)[:-1])
    rsi_sql = f"rsi_{config.rsi}" if config.rsi else "double(NULL)"
    checkpoint_sql = f"struct({time_column}, _lead_from AS lead_from, {sums_sql}{rsi_sql} AS rsi) AS mark"
    return df.filter("is_new").selectExpr(*columns, *config.columns, checkpoint_sql)


def add_indicators(
    series: OrderedGroups,
    config: IndicatorConfig,
    price_column: str = "close_price",
    resumed: bool = False,
) -> OrderedGroups:
    """Add ``config.columns`` to series of finite prices. Each indicator is null during its warm-up period.

    - The return is the change relative to the previous price, and null if that price is zero.
    - Volatility is the sample standard deviation of the returns, not annualised.
    - An EMA is seeded with the first price and uses the smoothing factor
      ``2 / (period + 1)``. MACD is the fast EMA minus the slow EMA.
    - RSI is smoothed gains as a percentage of smoothed absolute changes. Both are seeded with the first change
      and use the smoothing factor ``1 / period``. It is null until the price first moves.

    If ``resumed`` is set, the input must contain each decayed sum and ``_rsi``; non-null values override the computed
    ones. The output then includes the sums and ``_lead_from``, the start of each row's widest window.
    """

    def compute_indicators(
        df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*series.order)
        lagged_df = df.withColumns(
            {
                "_row": F.row_number().over(window),
                "_previous": F.lag(price_column).over(window),
            }
        )
        lagged_df = lagged_df.withColumns(
            {
                "_change": F.col(price_column) - F.col("_previous"),
                config.return_column: F.try_divide(price_column, "_previous") - 1,
            }
        )
        rolling_df = lagged_df.withColumns(
            _rolling_indicators(config, price_column, window)
        )
        sum_specs, smoothed, new_columns = (
            _decayed_sum_specs(config),
            _smoothed_indicators(config, price_column),
            config.columns,
        )
        if resumed:
            # The lookback must also exceed the RSI warm-up period, which is based on the row number.
            [time_column], lookback = series.order, max(
                _max_window_size(config), (config.rsi or 0) + 1
            )
            lookback_start = F.coalesce(
                F.lag(time_column, lookback).over(window),
                F.first(time_column).over(window),
            )
            rolling_df = rolling_df.withColumn("_lead_from", lookback_start)
            new_columns = [*new_columns, "_lead_from"]
            sum_specs = {
                name: (f"coalesce({name}, {expr})", decay)
                for name, (expr, decay) in sum_specs.items()
            }
            smoothed |= {
                name: F.coalesce("_rsi", expr)
                for name, expr in smoothed.items()
                if name.startswith("rsi")
            }
        sums_df = with_decayed_sums(rolling_df, partition_columns, "_row", sum_specs)
        return sums_df.withColumns(smoothed).select(*df.columns, *new_columns)

    result = series.looking_back(_lookback_rows(config), compute_indicators)
    return result.carry_forward(f"rsi_{config.rsi}") if config.rsi else result


def _ema_decay(period: int) -> float:
    return 1 - 2 / (period + 1)


def _rolling_indicators(
    config: IndicatorConfig, price_column: str, window: WindowSpec
) -> dict[str, Column]:
    """Build the expressions for the fixed-window indicators: SMA and volatility."""
    columns = {
        f"sma_{period}": F.when(
            F.col("_row") >= period,
            F.avg(price_column).over(window.rowsBetween(1 - period, 0)),
        )
        for period in config.sma
    }
    if config.volatility:
        frame = window.rowsBetween(1 - config.volatility, 0)
        is_full = F.count(config.return_column).over(frame) == config.volatility
        columns["volatility"] = F.when(
            is_full, F.stddev_samp(config.return_column).over(frame)
        )
    return columns


def _decayed_sum_specs(config: IndicatorConfig) -> dict[str, tuple[str, Decay]]:
    """Return the SQL expression and decay for each sum of price changes that the smoothed indicators use.

    An EMA is the price minus the decayed sum of its changes. In this form it
    equals the price exactly on the first row and throughout a constant series.
    """
    specs = {
        f"_trail_{period}": (
            f"_change * {_ema_decay(period)!r}D",
            Decay.fixed(_ema_decay(period)),
        )
        for period in (*config.ema, *config.macd)
    }
    if config.rsi:
        decay = Decay.fixed(1 - 1 / config.rsi)
        seed_weight = f"IF(_row = 2, {config.rsi}, 1)"
        specs["_gains"] = (f"greatest(_change, 0) * {seed_weight}", decay)
        specs["_moves"] = (f"abs(_change) * {seed_weight}", decay)
    return specs


def _smoothed_indicators(
    config: IndicatorConfig, price_column: str
) -> dict[str, Column]:
    """Build the expressions for the indicators that depend on the full history: EMA, MACD and RSI."""
    columns = {
        f"ema_{period}": F.expr(f"`{price_column}` - _trail_{period}")
        for period in config.ema
    }
    if config.macd:
        fast, slow = config.macd
        columns["macd"] = F.expr(f"_trail_{slow} - _trail_{fast}")
    if config.rsi:
        # An unchanged price decays both sums equally until they underflow, so such rows are forward-filled instead.
        needs_update = F.expr(
            f"_row = {config.rsi + 1} OR _row > {config.rsi} AND _change != 0"
        )
        columns[f"rsi_{config.rsi}"] = F.when(
            needs_update, F.try_divide("_gains", "_moves") * 100
        )
    return columns


def _lookback_rows(config: IndicatorConfig) -> int:
    """Return the number of preceding rows that can affect a row's indicators."""
    decay_lookbacks = [
        memory(decay.highest) for _, decay in _decayed_sum_specs(config).values()
    ]
    return 1 + max([_max_window_size(config), *decay_lookbacks])


def _max_window_size(config: IndicatorConfig) -> int:
    return max([*config.sma, config.volatility or 0])


def smooth_recent_closes(
    served: DataFrame, row_count: int = 60, window: int | None = None
) -> DataFrame:
    """Compute SMA and EMA chart lines over each ticker's latest ``row_count`` closing prices.

    Both averages start at the first selected row, so partial windows are included. The window size is derived
    from the row count unless ``window`` is given. Tickers with fewer rows than the window size are skipped.
    """
    min_window, max_window = (
        (window, window) if window else (MIN_CHART_WINDOW, MAX_CHART_WINDOW)
    )
    if min_window < 2:
        raise ValueError("A smoothing window must be at least 2")
    date_window = Window.partitionBy("ticker").orderBy("trade_date")
    closes_df = served.select("ticker", "trade_date", "close_price").dropna()
    chart_df = (
        top_n_per_group(closes_df, ["ticker"], [F.desc("trade_date")], row_count, "age")
        .withColumns(
            {
                "rows": F.first("age").over(date_window),
                "row_no": F.row_number().over(date_window),
                "change": (
                    F.col("close_price") - F.lag("close_price").over(date_window)
                ).cast("double"),
            }
        )
        .withColumn(
            "window_size",
            F.expr(f"int(least({max_window}, greatest({min_window}, rows div 4)))"),
        )
        .filter("rows >= window_size")
    )
    decay = Decay(
        "(1 - 2 / (window_size + 1))", _ema_decay(min_window), _ema_decay(max_window)
    )
    sums_df = with_decayed_sums(
        chart_df, ["ticker"], "row_no", {"trail": (f"change * {decay.sql}", decay)}
    )

    # Frame bounds must be constant, so scale the row numbers to fit window_size rows in a fixed range.
    scaled_position = integer_divide(F.col("row_no") * max_window, F.col("window_size"))
    frame = (
        Window.partitionBy("ticker")
        .orderBy(scaled_position)
        .rangeBetween(1 - max_window, 0)
    )
    return sums_df.select(
        *closes_df.columns,
        "window_size",
        (
            F.sum("close_price").over(frame).cast("double")
            / F.least("row_no", "window_size")
        ).alias("sma_close"),
        F.expr("double(close_price) - trail AS ema_close"),
    )
