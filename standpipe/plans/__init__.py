"""Job definitions: functions that take a session and an input directory and return a DataFrame.

Jobs that write tables also take an `output_dir`. Rerunning with the same directory resumes from its
existing state. If it is omitted, the job uses a new directory under `spark.checkpoint.dir`.

Where a job's result can be expressed in SQL, a `*_SQL` constant next to the job holds a reference
query in DuckDB's dialect over the input tables. The tests compare each job's output to its query.
"""
