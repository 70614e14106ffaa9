"""Structured Streaming jobs over the change log, the sync queue and the activity stream.

Every job reads its input as a file stream, processes micro-batches with
``foreachBatch`` and stops when no input remains (``availableNow``). Each batch
writes its results into a folder named by the batch id, replacing that folder
if the batch is replayed after a failure, and the checkpoint lets a later run
resume after the last committed batch. Final results are read back from those
folders, so they do not depend on how the input was split into batches.
"""
