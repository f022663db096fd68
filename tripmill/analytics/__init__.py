"""Reports on revenue, demand and routes over typed trips.

Each report first aggregates trips to a table whose size is bounded by the number of calendar periods
or grid cells. Window functions, subtotals and iterative algorithms run only on those aggregates.
"""
