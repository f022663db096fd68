"""Load, audit and analyse taxi trip records on Apache Spark."""
