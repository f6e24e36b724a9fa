"""repopulse: Spark jobs over source-code repository metadata.

The library finds popular new repositories in a catalog, publishes them as
JSON messages to a topic, ingests the topic into a keyed table that holds the
latest accepted record per repository, and reports on languages, stars and
the health of the message log.

Layout:

* ``repopulse.schema``     -- the fixed record, catalog and message-log schemas.
* ``repopulse.functions``  -- column expressions (JSON codec, dates, digests).
* ``repopulse.sources``    -- readers and writers for tables, topics and dumps.
* ``repopulse.operators``  -- DataFrame -> DataFrame building blocks.
* ``repopulse.plans``      -- batch pipelines composed from the operators.
* ``repopulse.streaming``  -- Structured Streaming versions of the pipelines.
* ``repopulse.jobs``       -- one entry point per job, taking a folder of tables.
"""

__version__ = "0.1.0"
