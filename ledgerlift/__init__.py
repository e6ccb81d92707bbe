"""ledgerlift: turn small-business ERP ledgers into analytics-ready tables on Spark.

The library flattens invoices, till sales, stock movements, stock levels,
prices and lots into wide tables, conforms their names and types, and
publishes them to target tables by replacement, append or keyed upsert.
It also runs backfills across yearly accounting databases, streaming
upserts, watermark-based incremental loads and analyses of the loader's
own run log.  Everything is expressed with the DataFrame API so Catalyst
plans the joins, pushes the filters and prunes the columns.
"""

__version__ = "0.1.0"
