"""Runnable jobs and reports over a folder of Parquet tables.

Each public function takes a SparkSession and the folder holding the tables
(``usage_log``, ``offset_ledger``, ``log_bounds``, ``batch_telemetry``,
``replay_requests``, ``bill_history``) and returns a DataFrame.  Jobs that
store output write under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""
