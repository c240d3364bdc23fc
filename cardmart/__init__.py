"""A card-transaction warehouse with fraud reporting, on Apache Spark."""
