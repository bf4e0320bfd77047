"""jobtrail: a Spark engine for tracking how job postings change over time.

It ingests daily job-board snapshots and their fetch logs, stores each
distinct version of a posting once under a content hash, turns escaped HTML
into plain text, and works out when each posting appeared and whether it has
closed, without mistaking a failed fetch for a withdrawal.
"""

__version__ = "0.1.0"
