"""clicktide: clickstream analytics on Spark.

Loads web events, removes bot traffic per day, computes daily rollups by
acquisition channel, hour of day and clicked element, stores them so any day
can be recomputed safely, and answers dashboard questions over the stored
results. Every step is a DataFrame transformation, so one plan covers any
number of days.
"""

from clicktide.config import Config

__all__ = ["Config"]
