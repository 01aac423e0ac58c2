"""Field-service work-order analytics on Spark.

The package turns raw work-order, assignment and workforce tables into
utilization, lifecycle, order-volume and crew-scheduling results. Every
operator is a function from DataFrames to a DataFrame, so operators compose
with ``DataFrame.transform`` and leave planning to Catalyst.

Layout:

* ``sources``    -- readers with declared schemas, and the few writers.
* ``functions``  -- column expressions shared by the operators.
* ``operators``  -- the relational building blocks.
* ``plans``      -- end-to-end jobs that read a folder of tables.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
