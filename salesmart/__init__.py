"""salesmart: retail point-of-sale analytics on Spark.

Loads store sale-line files into an append-only raw log, keeps the latest
version of every sale line, builds a star schema (stores, customers,
products, calendar, sales fact), derives reports and dashboard datasets, and
runs data-quality checks.  Every operator is a function over ``DataFrame`` or
``Column`` built from Spark's own expressions, so Catalyst plans and
whole-stage code generation apply throughout.
"""

__version__ = "0.1.0"
