"""corpusmill: build and profile web text corpora with Spark DataFrames.

The library is organised by what a corpus team does with its stage tables:

* ``sources``   - read and write stage tables, committed batches, upserts.
* ``functions`` - column expressions (whitespace rules, word and character
  counts, tokens, time parsing) and Arrow-batched HTML helpers.
* ``operators`` - DataFrame -> DataFrame steps: discovery, fetching,
  extraction, profiling, translation pairs and fetch-log analytics.
* ``plans``     - jobs over a folder of stage tables, each taking
  ``(spark, tables_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over the same tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
