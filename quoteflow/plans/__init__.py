"""Jobs: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the landed tables as ``<name>.parquet``:
``coin_msgs`` and ``floor_msgs`` (the two topics, one row per record),
``replay_lines`` (archived feed files, one row per line), ``commit_log``
(offset ranges the ingest jobs committed) and ``sink_columns`` (the target
tables' column listing).
"""
