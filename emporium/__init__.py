"""Spark-native analytics for an online marketplace.

Raw exports (orders, order lines, payments, reviews, customers, sellers,
products, geolocation and category names) are landed with lineage (Bronze),
cleaned and deduplicated (Silver), modelled as a star schema with sales,
delivery and satisfaction marts (Gold), checked by two quality suites and
published to a catalog or a JDBC database. Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
