"""Incremental content synchronisation on Spark.

Panels ("origins") list accounts; each account may have a subscription URL
whose content is fetched every poll cycle and mirrored into a document
store. The account's free-text note records the mirrored document id and a
12-hex fingerprint of the last mirrored content. This package plans, applies
and reports that synchronisation as Spark DataFrame jobs, in batch or with
Structured Streaming.

Layout:

- ``functions``: column expressions (fingerprints, note parsing, titles, URLs).
- ``sources``: table readers with explicit schemas, listing and command decoding.
- ``operators``: whole-table transformations (planning, receiver, audits, reports).
- ``plans``: multi-step sync passes and the versioned commit of their outputs.
- ``streaming``: continuous forms of ingestion, receiver and sync.
- ``jobs``: named jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.2.0"
