"""End-to-end jobs.

Each public job takes ``(spark, root)``, where ``root`` is the folder
holding the input tables as ``{name}.parquet``, runs its whole chain over
those tables, writes the tables the chain produces into a fresh run folder
under the session's shared checkpoint storage, and returns its result as a
DataFrame read back from storage (or a lazy DataFrame over written tables).
"""
