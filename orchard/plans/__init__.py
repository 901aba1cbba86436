"""One function per job, each taking ``(spark, tables_dir)`` and returning a
lazy DataFrame (a few jobs run small driver-side loops over model-sized
state, such as k-means centres)."""
