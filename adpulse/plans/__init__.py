"""Runnable jobs.  Each public function takes ``(spark, tables_dir)``, reads
the stored tables under ``tables_dir`` and returns its result as a
DataFrame; jobs that write keep their output under the session's shared
work folder (``spark.checkpoint.dir``)."""
