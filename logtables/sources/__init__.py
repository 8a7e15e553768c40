"""Where rows come from: stored tables, the message bus, and replays of it."""

from logtables.sources.bus import kafka_stream, replay_stream, select_topics, message_values
from logtables.sources.tables import read_table, read_landed

__all__ = ["kafka_stream", "replay_stream", "select_topics", "message_values", "read_table", "read_landed"]
