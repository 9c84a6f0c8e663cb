"""Message dispatch. Replies are persisted and only read from storage, so lazy evaluation can't resend."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.delivery.senders import Request, Sender, send_batches
from duecare.functions.messages import UNDELIVERED, parse_reply_status
from duecare.operators.numbering import NumberedRows
from duecare.sources import folders, schemas

# Make replies visible on task commit rather than job commit, so a job that fails partway through
# keeps the replies from its completed tasks.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class Pacing:
    """Limits for sending requests in batches of parallel tasks. Each task commits its own replies.

    Attributes:
        requests_per_task: Maximum requests per task, which bounds resends on task failure. Minimum 1.
        concurrency: Maximum number of tasks sending concurrently. Defaults to one per core.
    """

    requests_per_task: int = 1_000
    concurrency: int | None = None

    def __post_init__(self) -> None:
        if self.requests_per_task < 1 or (
            self.concurrency is not None and self.concurrency < 1
        ):
            raise ValueError("requests_per_task and concurrency must be positive")


@dataclass(frozen=True)
class AttemptLog:
    """Persisted gateway replies for one run. A request with a stored reply is never resent.

    Disable speculative execution for these jobs, since duplicate tasks would send duplicate messages.
    """

    spark: SparkSession
    path: str
    pacing: Pacing = Pacing()

    def send_first(self, requests: DataFrame, sender: Sender) -> None:
        """Send to each patient's primary number."""
        self._send(requests.filter(F.col("attempt") == 1), sender)

    def send_fallbacks(self, requests: DataFrame, sender: Sender) -> None:
        """Send to the fallback number of each patient whose first attempt was undelivered."""
        undelivered = self.read().filter(
            (F.col("attempt") == 1) & (F.col("status") == UNDELIVERED)
        )
        fallback_requests = requests.filter(F.col("attempt") == 2)
        self._send(
            fallback_requests.join(undelivered, "message_key", "left_semi"), sender
        )

    def read(self) -> DataFrame:
        """Read the raw replies stored so far and add their parsed ``status``."""
        replies = folders.read_or_empty(self.spark, self.path, schemas.SEND_ATTEMPTS)
        return replies.withColumn(
            "status", parse_reply_status(F.col("http_status"), F.col("detail"))
        )

    def _send(self, requests: DataFrame, sender: Sender) -> None:
        pending_df = requests.join(self.read(), ["message_key", "attempt"], "left_anti")
        pending_rows = NumberedRows(pending_df.select(*Request._fields))
        # Sending is network-bound, so size tasks by request count rather than bytes.
        concurrency = (
            self.pacing.concurrency or self.spark.sparkContext.defaultParallelism
        )
        batch_size = concurrency * self.pacing.requests_per_task
        for start in range(0, len(pending_rows), batch_size):
            num_partitions = min(concurrency, len(pending_rows) - start)
            replies = (
                pending_rows.between(start, start + batch_size, "number")
                .repartitionById(
                    num_partitions, (F.col("number") % num_partitions).cast("int")
                )
                .drop("number")
                .mapInArrow(partial(send_batches, sender), schemas.SEND_ATTEMPTS)
            )
            replies.write.mode("append").options(**_TASK_COMMIT_OPTIONS).parquet(
                self.path
            )
