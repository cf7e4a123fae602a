"""shelfwise: store-inventory analytics as composable Spark DataFrame jobs.

The package turns a raw daily store x product feed into cleaned tables,
features, risk classes, replenishment actions, an approval ledger, sales and
promotion KPIs, data-quality reports, demand models and document retrieval.

Layout:
  functions/  Column builders (rounding, white-space stripping, date parsing).
  sources/    Declared schemas and table readers and writers.
  operators/  DataFrame -> DataFrame transformations, one module per area.
  plans/      Jobs that read named tables from a folder and compose operators.
  streaming/  Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
