"""tryline: a Spark-native match-analytics lakehouse.

Fetched rugby result pages go in; typed match tables, data-quality reports
and team statistics come out. Every step is a DataFrame transformation that
stays distributed from the raw documents to the final statistics:

- ``tryline.sources``   reading tables and documents, landing raw pages, sinks
- ``tryline.operators`` HTML extraction, bronze/silver refinement, quality
                        checks and analyses
- ``tryline.functions`` column expressions for parsing, keying and naming
- ``tryline.plans``     end-to-end jobs and table-level entry points
- ``tryline.streaming`` the two ingestion flows as Structured Streaming jobs
"""

__version__ = "0.1.0"
