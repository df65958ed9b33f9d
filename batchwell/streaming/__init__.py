"""Structured Streaming jobs that incrementally maintain stored tables.

Each job takes a stream and a location that holds its tables and its checkpoint. By default, a job processes the
available data and returns its table, resuming from the checkpoint on the next start. Pass ``every`` as a trigger
interval to keep it running.

Late rows are always included. For bounded key sets, such as movies or locations, the running aggregate lives in
Spark's state store and changed rows are upserted. For unbounded key sets, such as windows, sensors or objects,
state could never be evicted, so each micro-batch appends a partial aggregate that is merged on read instead.
In both cases, ``StoredTable(spark, location).read()`` returns one merged row per key, even while the job runs.
"""
