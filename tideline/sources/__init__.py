"""Sources and sinks: fixed-schema table IO, export parsing, manifests, models."""

from tideline.sources.tables import SCHEMAS, read_table, write_partitions, write_table

__all__ = ["SCHEMAS", "read_table", "write_partitions", "write_table"]
