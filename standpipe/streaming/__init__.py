"""Streaming jobs that incrementally update stored tables as field data arrives.

A `stream_*` job ingests the files that have arrived since its last run on the same `output_dir`,
and returns the stored table. Given a trigger interval, such as "5 minutes", it runs until stopped.

Uploads can be months late and are sometimes duplicated, so no job uses a watermark. Unbounded
state is kept in the stored tables rather than in Spark's state store. That keeps each micro-batch
an ordinary batch plan, in which adaptive query execution can split skewed keys.
"""
