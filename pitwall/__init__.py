"""pitwall: a Spark-native warehouse for motor-racing results.

Raw session results are landed, typed into a staging shape, loaded insert-only
into normalized tables, modelled as a star schema and summarised into views
and chart-ready reports. Every step is a DataFrame transformation, so Catalyst
plans it and the work runs on the executors.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
