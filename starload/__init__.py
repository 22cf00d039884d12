"""starload: an incremental, re-runnable star-schema loader for sales extracts, on Spark.

Raw order, customer, product and category extracts are shaped into one order-line
fact table and two dimension tables, loaded into catalog tables behind a high-water
mark on the order date, and cleaned of whole-row duplicates.  Every step is a
DataFrame plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
