"""zonewise: batch and streaming data jobs on Spark that take raw files through
landing, clean and business zones.

The package is a set of composable ``Column -> Column`` and
``DataFrame -> DataFrame`` functions (``functions``, ``operators``), readers,
writers and a dataset catalog (``sources``), the flight, viewing and customer
pipelines built from them (``plans``), their continuous counterparts
(``streaming``), and named queries that run a pipeline over a folder of input
tables (``queries``).
"""

__all__ = ["functions", "operators", "plans", "queries", "sources", "streaming"]
