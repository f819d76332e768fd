"""sitepulse: site-performance analytics for multi-site wash businesses on Spark.

Computes monthly and quarterly KPIs, package mix, traffic profiles, weather and
economic context, a demand index and report documents for every hub and site
in one Spark plan.
"""

__version__ = "0.1.0"
