"""mensa: Spark-native analytics for campus card payments at dining venues.

The library cleans raw card swipes, joins them to account, terminal and
weather data to form the transaction fact table, and derives traffic and
spend reports, customer movement between venues, weather effects and
cross-validated demand forecasts from it.  Every step is a DataFrame
transformation, so Catalyst plans and Spark distributes the work.

Sub-packages:

* ``sources``   -- explicit schemas, readers and writers of the feeds and reports
* ``functions`` -- column expressions (validation, calendar, codes, bands)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- the jobs and named queries that bind sources to operators
* ``streaming`` -- Structured Streaming versions of the ingest and live reports
"""

__version__ = "0.1.0"
