"""rillet: keyed event streams and the changing tables derived from them, on Spark.

A topic is a folder of Parquet files holding records (``seq``, ``topic``, ``partition``,
``offset``, ``ts``, ``key``, ``value``). A table is the latest value per key of such a
stream, where a null value deletes the key, and every change to a derived result can
itself be published as a stream record. Everything is expressed as DataFrame
transformations so that Catalyst plans the work and the same functions serve batch
and Structured Streaming inputs.

Subpackages:

- ``rillet.functions``: column expressions (tokenizing, lenient JSON, ISO date-times, wire bytes).
- ``rillet.sources``: record schemas, topic folders, text-line and Avro sources and sinks.
- ``rillet.operators``: record transforms, tables, aggregates, joins, changelogs, topic maintenance.
- ``rillet.plans``: the named jobs over a folder of topic tables.
- ``rillet.streaming``: long-running forms with checkpoints, keyed state and idempotent sinks.
"""

__version__ = "0.1.0"
