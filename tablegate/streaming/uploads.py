"""Detect upload inactivity from a stream of object arrivals or a stream of listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablegate.functions.status import PENDING
from tablegate.functions.times import TimestampLike, timestamp_literal
from tablegate.operators.listings import check_keys_unchanged
from tablegate.operators.objects import get_first_seen
from tablegate.operators.sessions import upload_sessions
from tablegate.sources.workspace import materialize_if_large
from tablegate.streaming.settling import WatchEvaluationJob


class UploadSessions(WatchEvaluationJob):
    """Emits each burst of arrivals under a watch's prefix once its quiet period has been declared complete.

    Overdue rows are only reported here. Counting them would move or merge bursts that are already written.
    """

    table = "store_objects"
    event_time = "modified_at"
    verdict_schema = "watch_id bigint, first_at timestamp, last_at timestamp, object_count bigint, status string"
    key = ["watch_id", "first_at"]
    counts_overdue_rows = False

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return get_first_seen(batch_df)

    def due(self, facts_df: DataFrame, watermark: TimestampLike) -> DataFrame:
        return self.undecided(
            upload_sessions(self.watches, facts_df, watermark).where(
                col("status") != PENDING
            )
        )


class KeysUnchanged(WatchEvaluationJob):
    """Emit one result per watch when its listings stop changing or show a disallowed deletion.

    ``quiet_set`` watches compare key sets, while other watches compare key counts. A listing may span
    micro-batches, so it is evaluated only once the watermark reaches its poll time. A watch's listings are
    retained until its result is written.
    """

    table = "listing_polls"
    event_time = "polled_at"
    verdict_schema = f"{WatchEvaluationJob.verdict_schema}, object_count bigint"

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def compact(self, facts_df: DataFrame) -> DataFrame:
        return self.undecided(facts_df)

    def due(self, facts_df: DataFrame, watermark: TimestampLike) -> DataFrame:
        pending_df = materialize_if_large(self.undecided(self.watches))
        complete_listings_df = facts_df.where(
            col("polled_at") <= timestamp_literal(watermark)
        )
        return check_keys_unchanged(
            pending_df, complete_listings_df, col("kind") == "quiet_set"
        ).where(col("status") != PENDING)
