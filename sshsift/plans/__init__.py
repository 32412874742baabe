"""Built-in jobs over a directory of Parquet tables, with schemas defined in `sshsift.schemas`.

Each job is a function of (spark, data_dir) that returns a DataFrame. Jobs that write data take an
`output` directory, which defaults to a new directory under `spark.checkpoint.dir`. The
transformations live in the other packages, whose functions accept DataFrames from any source.

Use `python -m sshsift.plans` to list or run the jobs.
"""

# Default year that these jobs assume for syslog timestamps.
LOG_YEAR = 2025
