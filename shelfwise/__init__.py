"""shelfwise: weekly retail warehouse loading and analysis on Spark.

The library loads a small retail star schema (weekly store-by-product sales
facts, a product lookup, a store lookup) and a daily area report table from
raw deliveries, keeps raw and cleaned copies of every batch, blocks loads that
fail a data-quality check, and derives weekly product-level tables and sales
analyses from the loaded data.

Packages:

* ``functions``  Column -> Column helpers (dates, sizes, product codes, text).
* ``sources``    readers for table dumps, CSV exports, delimited tables,
                 JDBC sources, report fetches.
* ``sinks``      zones (raw and cleaned copies), warehouse tables, text writers.
* ``operators``  DataFrame -> DataFrame steps (projection, conform, joins,
                 quality checks, de-duplication).
* ``plans``      load pipelines and analyses built from the steps.
* ``streaming``  Structured Streaming versions of the arrival-driven loads.
* ``jobs``       ready-to-run jobs taking a session and a source folder.
"""

__version__ = "0.1.0"
