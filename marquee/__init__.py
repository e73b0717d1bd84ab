"""marquee: ratings and catalogue analytics expressed as Spark DataFrame jobs.

The package turns raw user ratings, a movie catalogue and free-text tags into
cleaned (silver) tables and analysis (gold) tables.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on a laptop or on a large cluster; only writers, readers of
written output and the job runners start Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
