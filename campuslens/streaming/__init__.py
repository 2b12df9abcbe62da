"""Structured Streaming jobs over landed lines.

Lines land as Parquet files in a landing folder, in landed_at order.  Each job
reads that folder as a stream, keeps its state in a checkpoint folder and writes
through ``foreachBatch`` into per-batch folders named by the batch id.  A batch
replayed after a failure carries the same id and the same input, and it
overwrites its own folder, so the output holds every line exactly once.

Copies of a line, however late they come, are recognised by the line keys that the
stream keeps as state in RocksDB, so a batch costs the same however much has landed
before it.  No line is dropped for its age.  With ``available_now=False`` a job goes on running and
returns its query, which can be stopped.
"""

from campuslens.streaming.jobs import (
    stream_first_seen_institutions,
    stream_landing_volume,
    stream_load_counters,
    stream_stage_admission_lines,
    stream_stage_survey_lines,
)

__all__ = [
    "stream_first_seen_institutions",
    "stream_landing_volume",
    "stream_load_counters",
    "stream_stage_admission_lines",
    "stream_stage_survey_lines",
]
