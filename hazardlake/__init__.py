"""Hazard-monitoring lakehouse jobs on Spark.

The package lands satellite fire detections and streamed hazard feeds (earthquakes,
vessel positions, river gauges, ocean buoys, disaster alerts) into Bronze tables with
lineage, cleans them into Silver, keeps history, and answers hazard and data-quality
questions with joins across space and time.

Layout:

- ``sources``   readers for the landed tables, the raw file store and the message bus
- ``sinks``     write-once file landing, quarantine envelopes and NDJSON pages
- ``functions`` column expressions: tokens, strict dates, redaction, geodesy, CSV checks
- ``operators`` reusable DataFrame operators: latest-per-key, proximity join, region
                 assignment, SCD2 history, connected components, halo windows
- ``plans``     the jobs themselves, one function per question, each taking
                 ``(spark, data_dir)`` and returning a DataFrame
- ``streaming`` Structured Streaming jobs over the message bus and the feed tables
"""

__version__ = "0.1.0"
