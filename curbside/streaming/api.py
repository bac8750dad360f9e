"""Following the open-data API: every record it serves, landed once and unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbside.sources.landings import LandedTable


PAGES_PER_FILE = 16


def start_api_stream(records: DataFrame, table: LandedTable, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
    """Append the records of ``paged_api.stream_paged_api`` to ``table``; go on from the checkpoint if there is one.

    A micro-batch repeated after a stop finds its landing finished and adds nothing.
    Without ``every`` (such as "5 minutes") the query ends once it has read all records.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        table.land(batch, f"batch-{batch_id}", pieces_per_file=PAGES_PER_FILE)  # pages are of even size

    writer = records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
