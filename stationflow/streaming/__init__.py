"""Structured Streaming versions of the ingest and the marts.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently: output is partitioned by batch id and a batch is
written with dynamic partition overwrite, so a batch replayed after a stop
replaces its own output instead of adding to it.  Aggregating streams keep
their state as tables of per-batch partial aggregates instead of Spark's
in-memory state store, so late rows are merged rather than dropped and the
memory held does not grow with the history.

Runs either catch up on what is present and return (``poll=None``,
``availableNow``) or keep polling every ``poll`` (``"10 minutes"`` for the
status feed).
"""
