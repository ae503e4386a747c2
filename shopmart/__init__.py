"""shopmart: online-shop data marts, incremental loads, history and data checks on Spark.

The library is a set of DataFrame functions.  ``sources`` reads and writes tables,
``functions`` holds column expressions, ``operators`` the reusable transformations
(staging, enrichment, merges, history, checks, sessions, sketches), ``plans`` the
jobs that compose them over a folder of source tables, and ``streaming`` the
continuous variants of the events load.
"""

from shopmart.session import configure, work_root, new_work_dir

__all__ = ["configure", "work_root", "new_work_dir"]
