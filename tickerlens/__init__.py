"""tickerlens: relate daily stock prices to scored news articles with Spark.

The package turns raw market-data responses and staged CSV-shaped rows into a
warehouse fact table (one row per article on a priced day, or one placeholder
per priced day without news) and reports price and sentiment measures over it.

Layout:

* ``sources``   - reading the project's tables, decoding raw JSON payloads,
                  staging CSV folders and writing the warehouse table.
* ``functions`` - Column expressions shared by the jobs (dates, batch keys,
                  statistics, sentiment labels).
* ``operators`` - DataFrame-to-DataFrame transformations and reports.
* ``plans``     - end-to-end jobs that read, transform and write.
* ``streaming`` - Structured Streaming jobs over landed responses.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
