"""Jobs: the run-history vault preset, audits, checks, reports and loads.

Each job takes a SparkSession and the folder holding the input tables, and
returns a DataFrame; jobs that write tables put them below the session's
shared checkpoint folder.
"""
