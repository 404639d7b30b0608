"""Incrementally update intraday features from a stream of fetched bars or by polling a vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.operators.bars import parse_intraday_times, nullify_non_finite_prices
from tapemill.plans.intraday import refresh_features
from tapemill.sources.lake import Lake
from tapemill.sources.polling import Poller, PollSchedule, read_poll_stream
from tapemill.streaming.arrivals import start
from tapemill.workspace import materialize

POLLS_PER_BATCH = 3


def follow_intraday(
    lake: Lake, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the raw intraday layer and refresh the features of the affected series.

    There is no watermark because even a very late correction changes every subsequent smoothed value.
    Each batch resumes from the smoothing state saved at the end of the week before its earliest bar.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_features(lake, parse_intraday_times(batch_df))

    return start(arrivals, process_batch, lake.stream_checkpoint("intraday"), every)


def start_intraday_stream(
    lake: Lake,
    poller: Poller,
    tickers: DataFrame,
    schedule: PollSchedule,
    polls_per_batch: int = POLLS_PER_BATCH,
) -> StreamingQuery:
    """Poll a vendor on a schedule and update the raw intraday layer and features from its responses.

    A polled bar fully overwrites the stored one. The query runs until stopped and resumes from the first
    unfinished poll. Reprocessing is idempotent because the latest poll of a bar always takes precedence.
    """
    checkpoint = lake.stream_checkpoint("vendor")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize first, or every subsequent action on the batch would call the vendor again.
        responses_df = materialize(
            nullify_non_finite_prices(batch_df), "vendor-replies"
        )
        polled_at = F.col("polled_at")
        metadata_columns = {
            "arrival_id": F.unix_micros(polled_at) * 1000,
            "first_polled_at": polled_at,
            "last_polled_at": polled_at,
        }
        refresh_features(
            lake, responses_df.withColumns(metadata_columns).drop("polled_at")
        )

    return start(
        read_poll_stream(poller, tickers, schedule, checkpoint, polls_per_batch),
        process_batch,
        checkpoint,
        "1 second",
    )
