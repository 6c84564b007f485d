"""Data sources and sinks: table schemas, feed decoders and the warehouse."""
