"""Structured Streaming over monthly drops as they arrive."""

from salesrecon.streaming.drops import DropStream, read_drop_stream

__all__ = ["DropStream", "read_drop_stream"]
