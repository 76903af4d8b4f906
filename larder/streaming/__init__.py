"""Structured Streaming jobs over folders of arriving files.

Every job keeps its progress in a checkpoint folder and can stop and resume
without losing or repeating rows:

* stateless outputs use Spark's file sink, which commits each micro-batch
  exactly once through its own log;
* outputs written with ``foreachBatch`` go to one folder per batch id,
  replaced on replay, so a batch re-run after a failure overwrites its own
  earlier attempt instead of adding to it;
* stateful results keep their state in the state store and emit only the
  keys a batch changed (update mode) to a change log; readers take each key's
  row from its latest batch, or compact the log into a table of its own.
"""
