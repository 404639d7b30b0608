"""Replay the alert history under a retraining cooldown.

Each trigger depends on the previous one, so a window function cannot compute them. Smaller tickers
use a single sequential scan. For larger ones, each alert is linked to the first alert at least one
cooldown later, and the chain from the earliest alert is resolved by pointer jumping (Wyllie, 1979).
The number of passes is logarithmic in the number of triggers, which is bounded by the history's time span.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.clock import MICROS_PER_HOUR
from tapemill.operators.groups import apply_over_groups, segment_rows, join_group_stats
from tapemill.settings import RetrainPolicy
from tapemill.workspace import materialize

# A scan is much cheaper than iterative joins, so it is used for tickers with up to this many segments of alerts.
_SEGMENTS_PER_SCAN = 10


def replay_cooldown(
    alerts: DataFrame, cooldown_hours: float = RetrainPolicy.cooldown_hours
) -> DataFrame:
    """Return each ticker's retraining triggers and the number of alerts each trigger covers.

    A ticker's first alert is a trigger, as is the first alert at least one cooldown after the previous
    trigger. Suppressed alerts do not extend the cooldown.
    """
    cooldown_micros = max(1, int(cooldown_hours * MICROS_PER_HOUR))
    alert_times = alerts.filter(F.isnotnull("detected_at")).select(
        "ticker", F.unix_micros("detected_at").alias("at")
    )
    max_scan_rows = _SEGMENTS_PER_SCAN * segment_rows(alerts.sparkSession)
    ticker_counts = alert_times.groupBy("ticker").count()
    is_large = F.col("count") > max_scan_rows
    if ticker_counts.filter(is_large).isEmpty():
        triggers = _find_triggers_by_scan(alert_times, cooldown_micros)
    else:
        with_counts = join_group_stats(alert_times, ticker_counts, ["ticker"], "count")
        triggers = _find_triggers_by_scan(
            with_counts.filter(~is_large), cooldown_micros
        ).unionByName(
            _find_triggers_by_pointer_jumping(
                with_counts.filter(is_large), cooldown_micros
            )
        )
    return triggers.select(
        "ticker",
        "trigger_no",
        F.timestamp_micros("at").alias("triggered_at"),
        "alert_count",
    )


def _find_triggers_by_scan(alert_times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Find triggers with a sequential scan. Each ticker's alerts must fit in a single array."""
    starts_sql = f"""aggregate(
        sequence(0, size(times) - 1),
        array(0),
        (found, i) -> IF(times[i] - times[element_at(found, -1)] >= {cooldown_micros}, array_append(found, i), found))"""
    triggers_sql = """transform(starts, (start, i) -> struct(
        i + 1 AS trigger_no,
        times[start] AS at,
        bigint(coalesce(get(starts, i + 1), size(times)) - start) AS alert_count))"""
    times_by_ticker = alert_times.groupBy("ticker").agg(
        F.sort_array(F.collect_list("at")).alias("times")
    )
    return times_by_ticker.withColumn("starts", F.expr(starts_sql)).select(
        "ticker", F.inline(F.expr(triggers_sql))
    )


def _find_triggers_by_pointer_jumping(
    alert_times: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Find triggers for tickers of any size. Each pass doubles both the resolved chain and the jump length."""
    links = materialize(
        _build_trigger_links(alert_times, cooldown_micros), "cooldown-links"
    )
    chain = links.filter("node = 0").selectExpr("ticker", "node", "1 AS trigger_no")
    jumps = links.select("ticker", "node", "target")
    stride = 1
    while not jumps.isEmpty():
        next_triggers = chain.join(jumps, ["ticker", "node"]).selectExpr(
            "ticker", "target", f"trigger_no + {stride}"
        )
        chain = materialize(chain.union(next_triggers), "cooldown-chain")
        next_jumps = jumps.selectExpr("ticker", "node AS target", "target AS beyond")
        doubled_jumps = jumps.join(next_jumps, ["ticker", "target"]).selectExpr(
            "ticker", "node", "beyond AS target"
        )
        jumps = materialize(doubled_jumps, "cooldown-jumps")
        stride = stride * 2
    triggers = chain.join(links, ["ticker", "node"])
    return triggers.selectExpr(
        "ticker", "trigger_no", "at", "target - node AS alert_count"
    )


def _build_trigger_links(alert_times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Link each distinct alert time (``node``) to the one that would trigger next (``target``).

    A node's id is the number of earlier alerts, so its target is the number of alerts before its cooldown
    ends. A zero-count marker row at the end of the cooldown lets one running count provide both.
    """
    counts_by_time = alert_times.groupBy("ticker", "at").agg(
        F.count("*").alias("alerts")
    )
    markers = counts_by_time.selectExpr(
        "ticker",
        "at",
        f"stack(2, at, alerts, at + {cooldown_micros - 1}, 0L) AS (mark, alerts)",
    )
    markers = materialize(markers, "cooldown-marks")
    running_counts = apply_over_groups(
        markers, ["ticker"], ["mark"], lambda group: group.running_sums(upto="alerts")
    )
    prior_count = F.expr("upto - alerts")
    return running_counts.groupBy("ticker", "at").agg(
        F.min(prior_count).alias("node"), F.max(prior_count).alias("target")
    )
