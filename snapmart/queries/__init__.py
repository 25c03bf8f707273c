"""Entry points that run each job or analysis on a folder of input tables: `query(spark, folder)`.

The input folder is never modified. Queries that write data use a fresh scratch warehouse; to
persist the tables, run the underlying job against your own warehouse.
"""

from datetime import date

# Default as-of date for age calculations.
REPORTING_DATE = date(2025, 3, 16)
