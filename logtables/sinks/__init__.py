"""Where rows go: Parquet appends, flat, by key or by event day."""

__all__ = []
