"""wattshift: electricity time-series analytics on Spark.

Turns landed price, generation, weather and carbon-intensity feeds for many
price zones into a validated hourly table, flags cheap and low-carbon hours,
ranks the best local-time windows for flexible consumption, prices the effect
of shifting load there, and forecasts the next hour's price.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``zone`` so
that one job serves all zones at once.
"""

__all__ = ["session", "schemas"]
