"""Field visit analytics on Spark.

From a visit log, an outlet master and small tables of standard visit times,
the library cleans and classes visits, works out each visit's planned time
and reports planned against actual hours, volume per hour, totals by location
and chain, the split of time between visit classes, and first against second
visits on the same day.
"""

__version__ = "0.1.0"
