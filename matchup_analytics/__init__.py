"""Head-to-head game analytics on Spark.

The package turns a raw game-results feed, a sportsbook quote feed and a
closing-odds file into typed tables, per-game features, fitted margin and
win-probability models, weekly picks and market reports.  Every step is a
DataFrame transformation, so the same code runs on a laptop or a cluster.

Layout:

* ``sources``   - reading and typing the feeds, writing and re-reading outputs
* ``functions`` - column expressions shared by many steps (parsing, scoring)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs that take a data folder and return results
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["config"]
