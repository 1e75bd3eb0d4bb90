"""Declared schemas, table readers, the shared work area and catalog/write helpers."""
