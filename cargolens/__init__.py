"""cargolens: shipping-case reconciliation on Spark.

The library turns vendor case lists, warehouse stock workbooks, warehouse
invoices and a case scan stream into one conformed row per case, movements,
monthly occupancy and storage charges, invoice-to-package matches with their
exceptions, and the quality checks and KPIs built on top of them.

Layout:

* ``sources``   explicit schemas, table readers and the bounded rule tables
* ``functions`` column expressions (key cleaning, code parsing, dates)
* ``operators`` ``DataFrame -> DataFrame`` building blocks
* ``plans``     jobs that read the tables of a data folder and run operators
* ``streaming`` Structured Streaming jobs over the scan stream
"""

__version__ = "0.1.0"
