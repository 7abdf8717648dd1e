"""reelrank: a Spark-native collaborative-filtering engine.

The package reads raw rating and catalog files, trains and stores matrix
factorisation models, recommends movies to users and audiences to movies,
finds similar users and movies, and publishes serving tables.  Every job is a
DataFrame plan that Spark partitions, shuffles and optimises; Python code runs
only inside Arrow-batched tasks where a dense kernel is needed.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
