"""Readers and writers for the tables and reports of the gap analyses."""

from taxogap.sources.readers import (
    MissingColumnsError,
    Tables,
    read_name_snapshot,
    read_name_snapshots,
    read_occurrences,
    read_parsed_names,
    read_rank_vocabulary,
    read_report,
    validate_rank_vocabulary,
)
from taxogap.sources.writers import (
    copy_release,
    write_name_requests,
    write_name_snapshot,
    write_record_buckets,
    write_report_csv,
    write_report_parts,
    write_report_tsv,
)

__all__ = [
    "MissingColumnsError",
    "Tables",
    "copy_release",
    "read_name_snapshot",
    "read_name_snapshots",
    "read_occurrences",
    "read_parsed_names",
    "read_rank_vocabulary",
    "read_report",
    "validate_rank_vocabulary",
    "write_name_requests",
    "write_name_snapshot",
    "write_record_buckets",
    "write_report_csv",
    "write_report_parts",
    "write_report_tsv",
]
