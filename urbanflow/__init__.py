"""urbanflow: urban mobility analytics on Spark DataFrames.

Turns ride-hail, bike-share and fleet feeds into cleaned tables, hourly flow
panels, quality reports, spatial metrics, road-network travel times and demand
models.  Every job is a function from DataFrames (or a table folder) to a
DataFrame, so Catalyst plans the whole chain.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
