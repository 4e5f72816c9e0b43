"""rinkflow: ice-hockey analytics on Spark.

Raw game feeds, shift charts, final game documents, league documents and
stored statistics pages go in; ordered play-by-play logs, season tables,
player statistics and an expected-goals model come out.  Every operator is a
function from DataFrames to DataFrames, so a whole season (or sixteen of
them) runs as one lazy Spark plan.
"""

__all__ = ["session"]
