"""sensorlake: a consent-gated sensor lake on Spark.

Customer records, phone motion readings and device distance readings arrive in a
landing zone. The jobs in this package keep only the data of people who agreed
to share it for research, remove duplicates and personal fields, align the two
sensor series in time and publish trusted and curated tables, with audits and
analyses on top. Everything is DataFrame, Spark SQL or Structured Streaming work.
"""

__version__ = "0.1.0"
