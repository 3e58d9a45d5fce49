"""Reading the stored tables with declared schemas, per tenant."""

from stockroom.sources.tables import Tables, only_active, tables

__all__ = ["Tables", "only_active", "tables"]
