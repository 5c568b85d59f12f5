"""Spark jobs that replace a hand-kept sales workbook with numbers that can be proved.

The package reads branch workbooks (as cell rows) and monthly CSV exports (as file bytes),
validates every line while keeping its origin, flags pasted repeats, prices each line at the
price in force on its date, builds tested monthly summaries and reconciles them cell by cell
with the figures the branches reported, splitting every revenue gap into repeated lines, stale
prices and an explicit unexplained rest.

Every operator takes and returns DataFrames and runs no Spark action; only the sinks in
``salesrecon.plans`` write or gate.
"""

__version__ = "0.1.0"
