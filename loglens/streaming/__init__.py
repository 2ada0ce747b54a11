"""Structured Streaming versions of the log and corpus jobs.

Every job is restartable from its checkpoint folder without loss or double
counting:

* running aggregates (per ip, per country, bot flags, word counts) run in
  update mode and write each micro-batch's changed rows through
  ``foreachBatch`` into ``{out}/log/batch_id=N/attempt=...``; a replayed
  batch writes identical rows again, and since counts only grow the current
  value of a key is its largest count in the change log
  (``read_running_counts``). ``compact_running_counts`` stores a snapshot so
  that reads skip the batches it covers;
* append-only outputs (deduplicated records, parsed lines, finalised minutes)
  use the Parquet file sink, whose commit log makes them exactly-once.
"""
