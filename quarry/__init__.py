"""quarry: Spark DataFrame jobs for log analytics, hotel bookings, bank command ledgers
and image-dataset curation.

Every operator takes and returns DataFrames. Sub-packages:

- ``functions``  column expressions (text parsing, hashing order, geometry)
- ``operators``  DataFrame-in, DataFrame-out building blocks per domain
- ``sources``    readers, writers and the versioned table store
- ``plans``      whole jobs over a folder of tables, one function per job
- ``streaming``  Structured Streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
