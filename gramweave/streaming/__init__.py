"""Structured Streaming jobs over the landing log.

Each job reads landings as a stream, stores what every micro-batch brings with
``foreachBatch``, and keeps its progress in a checkpoint folder, so it can be
stopped and restarted at any point. A micro-batch replayed after a failure
replaces its own rows and changes nothing else.
"""
