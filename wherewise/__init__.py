"""wherewise: site-selection analytics on Spark.

Answers which kind of business should open where, and why, for any number of
candidate sites: radius counts of infrastructure and competitors, rent and
footfall features, site profiles, validated viability models with
attributions, market saturation and returns, peer supply gaps, what-if
scenarios and ranked recommendations. Every operator takes and returns Spark
DataFrames.
"""

__all__ = ["config"]
