"""pedalgrid: bicycle-counter and climate-grid analytics on Spark.

Raw counter readings are rolled up to daily totals per site, direction and
day, enriched with site metadata, matched to their nearest climate-grid cell
and joined to that cell's daily weather (the *gold* table).  On top of gold
the package offers dashboard reports, descriptive statistics, per-district
regression comparisons, clustering, principal components, isolation-forest
anomaly flags and LOWESS trends, all as DataFrame-to-DataFrame operators.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
