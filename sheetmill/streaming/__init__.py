"""Structured Streaming jobs: incremental ingestion of workbooks and staged rows, and streaming aggregations.

===============  ===========================================================================
``workbooks``    Ingest a stream of uploaded objects, or watch a folder for new files
``notices``      Ingest the objects referenced by arrival events, whichever arrives first
``boards``       Upsert a stream of staged rows; maintain arrival counts and file statuses
===============  ===========================================================================

No job uses a watermark: a report may arrive weeks late and must still be processed. Ordering is resolved by the
version columns in keyed tables instead, which also makes replaying a micro-batch idempotent.

With a trigger interval such as ``"1 minute"``, a query runs until it is stopped. Without one, it processes all
available data and terminates. In both cases it resumes from its last checkpoint.
"""
