"""airlake: a Spark-native engine for air-quality time series.

Raw sensor feeds (per-city daily, hourly and archive CSV files, landed JSON API
responses) are cleaned, reconciled and gap-filled into a daily PM2.5 index,
summarised by city and period, and used to train and evaluate forecasts with
Spark MLlib. Every operator is a DataFrame transformation over all series at
once, keyed by a ``city`` column rather than one table per city.
"""

__version__ = "0.2.0"
