"""tidemark: incremental, quality-checked claims analytics on Spark.

The library turns raw delivered feeds (one row per delivered line, with the
file it came from and the time that file arrived) into:

* bronze  - keyed tables with lineage, updated only when content changes;
* silver  - cleaned claims enriched with member and provider attributes,
            plus monthly claim metrics;
* gold    - monthly cost reports,

and keeps the derived layers current by recomputing only the months that late
or corrected rows touch.  Every layer is gated by declarative quality checks.

Sub-packages:

``functions``  column expressions (money arithmetic, dates, text, fingerprints)
``sources``    feed readers and Parquet table storage (partition replacement)
``operators``  general DataFrame operators: keyed state, conformance,
               summaries, change tracking, checks, history, graphs
``plans``      the claims model and its layer jobs and reports
``streaming``  Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
