"""gridcast: hourly grid time series on Spark.

Cleans and gap-fills raw energy and weather exports, models them as relational
tables and nested documents, applies batches of record changes, answers range,
peak, mix, trend and seasonality questions, builds forecasting features and
trains, compares and applies next-hour load models.  Everything is expressed as
DataFrame plans so Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
