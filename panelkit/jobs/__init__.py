"""One job per analysis: ``job(spark, folder, **parameters) -> DataFrame``.

``folder`` holds the feeds as ``<table>.parquet``.  Parameters default to the example
feed's values in :data:`panelkit.presets.SAMPLE`; pass your own for other data.  Jobs
that store a table write it under ``store`` (default: a new folder below the session's
shared checkpoint folder) and return the stored table as read back.
"""
