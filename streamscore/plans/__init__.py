"""Ready-made jobs over a folder of tables, one function per report or job.

Each function takes a Spark session and the folder that holds the log tables
(``post_log``, ``scored_log``, ``model_replies``, ``archive_lines``,
``window_log``, ``documents``; one Parquet table each) and returns a DataFrame.
"""
