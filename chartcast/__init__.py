"""chartcast: music-chart analytics and hit forecasting on Spark DataFrames.

The package turns raw chart history, catalogue payloads, lyrics pages and social
posts into song-level features, fits a peak-tier classifier, and ranks each week's
likely hits in batch or as a Structured Streaming job.

Layout:
    sources/    declared schemas, readers, ingest jobs and table writers
    functions/  Column -> Column expressions (dates, tiers, text rules)
    operators/  DataFrame -> DataFrame building blocks grouped by domain
    plans/      end-to-end jobs composed from the operators
    streaming/  the weekly scoring stream
"""

__version__ = "0.1.0"
