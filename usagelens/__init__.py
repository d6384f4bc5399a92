"""usagelens: usage analytics for report-server extracts on Spark.

Labs deliver monthly extracts saying who ran which report, how often and how
slowly. usagelens loads them into a raw layer with lineage, cleans months and
account names, rolls everything up into one summary table and answers the
dashboard's questions (adoption, top users, slowest and heaviest reports) as
Spark DataFrames.
"""

__version__ = "0.1.0"
