"""Schemas, table readers and writers, and response parsing."""

from quotelake.sources import responses, schemas
from quotelake.sources.tables import Lake, append_by_day, overwrite_days, read_layer, read_source

__all__ = ["Lake", "append_by_day", "overwrite_days", "read_layer", "read_source", "responses", "schemas"]
