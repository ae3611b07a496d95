"""Readers for raw sources and writers for derived tables."""

from epitide.sources.raw import RawSources, SourceError
from epitide.sources.warehouse import Layout, Warehouse

__all__ = ["Layout", "RawSources", "SourceError", "Warehouse"]
