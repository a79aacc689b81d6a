"""plover: Spark-native analytics over a filtered social-post stream.

The package is a set of lazy DataFrame functions. Each analysis takes the
tables it needs (or a folder holding them) and returns a DataFrame; nothing is
collected to the driver except scalars (totals, convergence checks) in the
iterative graph and model jobs.

Layout:

* ``schema``      declared record schema of a stream delivery.
* ``functions``   column expressions (first hashtag, event time, text rules...).
* ``operators``   reusable relational building blocks (rankings, latest
                  delivery, sessionization, graph iterations, range and as-of
                  joins, table merges).
* ``sources``     table readers, the JSON-lines feed scanner and result sinks.
* ``plans``       the analyses themselves, grouped by subject.
* ``streaming``   Structured Streaming jobs over the record stream.
"""

__version__ = "0.1.0"
