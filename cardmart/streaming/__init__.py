"""Warehouse pipelines implemented as Structured Streaming jobs over a landing folder.

Each job persists its state in its own tables and updates them in `foreachBatch`, with one commit per micro-batch.
Spark's keyed state would send all rows for the service card to one task and delay results until the watermark
passes. State tables avoid both problems and allow a late row to retract an alert.
"""
