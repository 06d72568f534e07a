"""Score streams of requests and raw trips, deduplicated by id.

Deduplication state is retained indefinitely unless ``state_ttl`` is set.
"""

from pyspark.sql import DataFrame

from tripcast.jobs.serving import answers, decide_requests
from tripcast.models.bundle import TripModel
from tripcast.models.ensemble import TreeEnsemble
from tripcast.sources import storage
from tripcast.sources.batch_table import BatchTable
from tripcast.sources.requests import rejected_requests
from tripcast.sources.workspace import cached
from tripcast.streaming.job import StreamJob, deduplicate_stream


def score_requests(
    requests: DataFrame,
    model: TreeEnsemble,
    output_dir: str,
    state_ttl: str | None = None,
) -> StreamJob:
    """Append one response per request id to ``answers`` and rejected requests to ``quarantine``."""
    spark = requests.sparkSession
    decisions = deduplicate_stream(
        decide_requests(requests, model), "request_id", state_ttl
    )
    responses = BatchTable(
        spark, storage.join(output_dir, "answers"), answers(decisions).schema
    )
    quarantine = BatchTable(
        spark,
        storage.join(output_dir, "quarantine"),
        rejected_requests(decisions).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            responses.write_batch(answers(batch_df), batch_id)
            quarantine.write_batch(rejected_requests(batch_df), batch_id)

    return StreamJob(
        decisions, write_batch, responses.read, output_dir, state_per_record=True
    )


def score_trips(
    trips: DataFrame, model: TripModel, output_dir: str, state_ttl: str | None = None
) -> StreamJob:
    """Append the predicted duration in seconds for each new trip id to ``predictions``."""
    scored = model.with_prediction(trips).select("id", "pickup_datetime", "prediction")
    table = BatchTable(
        trips.sparkSession, storage.join(output_dir, "predictions"), scored.schema
    )
    stream = deduplicate_stream(scored, "id", state_ttl)
    return StreamJob(
        stream, table.write_batch, table.read, output_dir, state_per_record=True
    )
