"""Jobs: each ``*_job(spark, data_dir)`` reads the service's tables from ``data_dir`` and runs one
operator with the standard report parameters (``plans.settings``); ``requests`` applies change
requests in batches or replays the whole request log."""
