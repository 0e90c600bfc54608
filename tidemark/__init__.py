"""tidemark: event-time analytics over shop clickstreams, access logs, logins and orders.

The library is a set of plain DataFrame functions. Batch forms use only built-in
Spark expressions, so Catalyst pushes filters to the Parquet scan and whole-stage
codegen runs the hot path; streaming forms run the same logic on Structured
Streaming with watermarks and keyed state.

Layout:

* ``sources``   - readers and writers: raw tables, text logs, Kafka, console.
* ``functions`` - column expressions: line parsers, time buckets, report text.
* ``operators`` - reusable operators: sliding-window counts and top-N,
  sequence patterns (next event, followed-by, bursts, runs), prefix maxima,
  heavy hitters.
* ``plans``     - the end-to-end jobs, one function per report or table.
* ``streaming`` - streaming forms of the jobs, with checkpointed sinks.
"""

__version__ = "0.1.0"
