"""Column rules for cleansing the feeds, as native Spark expressions."""
