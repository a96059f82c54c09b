"""PySpark geo-analytics for social network event logs."""
