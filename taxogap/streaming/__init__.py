"""Structured Streaming versions of the candidate jobs.

Occurrence files arrive in a folder after interpretation. The streaming jobs
apply the batch screens unchanged, keep their aggregation state in the query
checkpoint and publish results through ``CommittedTable``, which makes each
micro-batch visible only once it is committed.
"""

from taxogap.streaming.alerts import new_name_alerts, read_alerts, start_alert_job
from taxogap.streaming.jobs import (
    candidate_stream,
    flagged_daily_stream,
    read_stream_candidates,
    read_stream_wanted,
    read_flagged_daily,
    start_candidate_job,
    start_flagged_daily_job,
    start_wanted_job,
)
from taxogap.streaming.tables import CommittedTable

__all__ = [
    "CommittedTable",
    "candidate_stream",
    "flagged_daily_stream",
    "new_name_alerts",
    "read_alerts",
    "read_flagged_daily",
    "read_stream_candidates",
    "read_stream_wanted",
    "start_alert_job",
    "start_candidate_job",
    "start_flagged_daily_job",
    "start_wanted_job",
]
