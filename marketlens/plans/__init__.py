"""End-to-end jobs: each takes ``(spark, landing_dir)`` and returns a DataFrame.

``landing_dir`` is the folder holding the landing tables ``market_pages``,
``book_snapshots`` and ``spot_depth``.  Jobs that store tables write them under
the cluster's shared folder (``spark.checkpoint.dir``), one warehouse per
landing folder, and return what they stored.
"""
