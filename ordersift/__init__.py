"""ordersift: clean messy order exports and find the revenue declines a healthy total hides.

The library is a set of PySpark DataFrame operators.  ``sources`` reads and writes
order data (Parquet tables, CSV files, raw CSV lines), ``functions`` holds column
expressions (label normalising, date parsing, exact money sums, repeatable draws),
``operators`` holds DataFrame-to-DataFrame steps (cleaning, profiling, period
comparison, segments, measures, test-data generators), ``plans`` wires them into
jobs that start from a data folder, and ``streaming`` keeps results current while
an export arrives as a stream.
"""

__version__ = "0.1.0"
