"""Streaming refresh: keep the tables current as export shard files land."""

__all__ = []
