"""Warehouse table definitions: columns, descriptions, keys and storage layouts."""
