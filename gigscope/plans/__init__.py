"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs whose purpose
includes writing a dataset write it under the session's work root (see
``gigscope.session.work_root``) and return what they wrote.
"""
