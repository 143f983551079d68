"""A sales warehouse on Spark: CRM and ERP extracts into a validated bronze, silver and gold star schema."""

__version__ = "0.1.0"
