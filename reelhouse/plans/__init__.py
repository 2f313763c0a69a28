"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding ``<table>.parquet`` for every table the job reads.
"""
