"""enermart: Spark jobs that turn captured gas and power market reports into typed tables.

Raw captures (futures JSON, settlement CSV, spot-report HTML, positioned text
from settlement PDFs, locational marginal price archives and stored web pages)
are decoded, validated and joined into date-partitioned tables, quality alerts
and monthly reports.  Every job is a DataFrame transformation over all days at
once: "today" is a column and "yesterday's file" is a join.
"""

__all__ = ["session"]
