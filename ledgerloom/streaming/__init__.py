"""Structured Streaming jobs: loading landing files and keeping serving tables current.

Every stream reads a folder of Parquet files as they arrive (the file source
records processed files in its checkpoint) and handles each micro-batch in
``foreachBatch``.  A micro-batch writes its output to ``epoch=<batch id>``
in overwrite mode, so a batch replayed after a stop rewrites the same
folder instead of adding to it: every input file counts exactly once however
often the stream stops and restarts.  A reader may see the folder of a batch that
is still to be committed; its replay writes the same rows again.
"""
