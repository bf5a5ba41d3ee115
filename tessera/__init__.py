"""tessera: bank reports, flight analytics and book-catalog jobs on Spark DataFrames.

Subpackages:

* ``sources``   -- typed table readers, text/JDBC/document sources and snapshot sinks
* ``functions`` -- column-level helpers (labels, form-field extraction, vote parsing)
* ``operators`` -- DataFrame-to-DataFrame building blocks (top-k, exact means,
  segmented scans, connected components, reachability, global positions)
* ``plans``     -- the named jobs: each takes ``(spark, root, **params)`` and
  returns a lazy DataFrame over the tables found under ``root``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["schemas", "session"]
