"""Structured Streaming jobs that keep the ratings aggregates current.

Sources are folders that deliveries land in, read with a fixed schema.
Aggregates run as stateful streaming aggregations in update mode; every
micro-batch writes only the keys it changed into a change log partitioned by
batch id (replacing that batch's partition, so a replayed batch writes the
same files again), and readers take the latest version of each key. Progress
lives in a checkpoint folder next to the change log, so a stopped job resumes
from its last committed batch without counting a row twice.
"""
