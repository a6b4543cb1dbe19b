"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trackmill.session import settings
from trackmill.sources.lake import Lake


class LateDataError(RuntimeError):
    """Rows arrived after their results were finalized and were dropped by the watermark."""


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and state in its lake.

    After a shutdown or crash, a new instance on the same lake resumes after the last completed
    batch with exactly-once semantics.
    """

    name: ClassVar[str]
    input_schema: ClassVar[str]
    # State store settings that Spark pins in the checkpoint when a query first starts.
    state_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.state_folder = lake.stream_state(self.name)

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job's queries in the background.

        `trigger` is passed to `DataStreamWriter.trigger`, e.g. `processingTime="1 minute"`.
        """
        return list(self._queries(stream, trigger))

    def drain(self, stream: DataFrame) -> None:
        """Process all available input, then stop.

        Raises `LateDataError` at the end if a watermark dropped rows. The job can still be resumed.
        """
        dropped_count = 0
        for query in self._queries(stream, {"availableNow": True}):
            query.awaitTermination()
            operators = (
                op
                for progress in query.recentProgress
                for op in progress.stateOperators
            )
            dropped_count += sum(op.numRowsDroppedByWatermark for op in operators)
        if dropped_count:
            raise LateDataError(
                f"{self.name} left out rows that came out of arrival order"
            )

    def flush(self) -> None:
        """Finalize any buffered results that are waiting for more input."""

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return stream writers by query name. A query may read the output of an earlier one."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table as of the last completed batch."""

    def _queries(self, stream: DataFrame, trigger: Mapping) -> Iterator[StreamingQuery]:
        return (self._start(*item, trigger) for item in self.writers(stream).items())

    def _start(
        self, name: str, writer: DataStreamWriter, trigger: Mapping
    ) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", f"{self.state_folder}/progress/{name}"
        )
        with settings(self.lake.spark, self.state_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()
