"""Load, validate and analyse quarterly digital-payment statistics with Apache Spark."""
