"""rollwise: call-record, text, time-series, link-graph, keyed-cell and product
recommendation jobs written as composable Spark DataFrame operators.

Layout:

* ``rollwise.functions`` - column expressions shared by the jobs (strict parsing,
  string hashing, ranking helpers).
* ``rollwise.sources`` - loaders that turn raw text lines into typed tables, and
  the sinks that write results.
* ``rollwise.operators`` - DataFrame-to-DataFrame operators grouped by workload.
* ``rollwise.plans`` - end-to-end jobs over a folder of input tables.
* ``rollwise.streaming`` - Structured Streaming versions of the ingest and live
  recommendation jobs.
"""

__version__ = "0.1.0"
