"""Predefined queries that use the standard campaign parameters.

Every public function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per input table, and returns a DataFrame. Data written by a query is kept only
for the lifetime of the Spark application, unless ``standard.RUN_FOLDER_CONF`` is set on the session
to a persistent folder. For other parameters or dates, call ``tillmark.jobs`` and
``tillmark.operators`` directly, as these functions do.
"""
