import math
import shutil

from larder.operators import products, text
from larder.operators.clustering import save_model
from larder.operators.profiling import count_missing_values
from larder.schema import DUMP_SCHEMA
from larder.streaming import jobs

from dump_rows import NAN, dump_frame, dump_row


def _rows(df):
    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    return sorted(map(key, df.collect()), key=repr)


def _dump_chunks():
    chunks = []
    for b in range(4):
        chunk = [dump_row(f"{100 + i}", modified=1000 * b + i, name=f"b{b}") for i in range(5)]
        chunk.append(dump_row("pl-x", features=None))
        chunk.append(dump_row("100", modified=1, name="late old version"))
        chunk.append(dump_row(" 55", **{"fat_100g": NAN}))
        chunks.append(chunk)
    return chunks


def _run(spark, chunks, src, start, fmt="parquet"):
    """Write the first half, run, stop, write the rest, resume."""
    half = len(chunks) // 2
    for part in (chunks[:half], chunks[half:]):
        for rows in part:
            if fmt == "text":
                spark.createDataFrame([(v,) for v in rows], "value string").coalesce(1).write.mode("append").text(src)
            else:
                dump_frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
        schema = DUMP_SCHEMA if fmt != "text" else "value string"
        stream = jobs.file_stream(
            spark, src, schema if fmt != "text" else spark.createDataFrame([], schema).schema, fmt=fmt, max_files_per_trigger=1
        )
        query = start(stream)
        query.awaitTermination()
        assert query.exception() is None


def test_stream_ingest_equals_batch_after_restart(spark, scratch):
    chunks = _dump_chunks()
    _run(spark, chunks, f"{scratch}/src", lambda s: jobs.start_dump_ingest(s, f"{scratch}/out", f"{scratch}/cp"))
    dump = dump_frame(spark, [r for c in chunks for r in c])
    assert _rows(jobs.read_batches(spark, f"{scratch}/out/products")) == _rows(products.typed_products(dump))
    assert _rows(jobs.read_batches(spark, f"{scratch}/out/quarantine")) == _rows(products.quarantined_rows(dump))


def test_stream_latest_per_code_ignores_late_older_versions(spark, scratch):
    chunks = _dump_chunks()
    _run(spark, chunks, f"{scratch}/src", lambda s: jobs.start_latest_per_code(s, f"{scratch}/latest", f"{scratch}/cp"))
    dump = dump_frame(spark, [r for c in chunks for r in c])
    latest = jobs.read_latest(spark, f"{scratch}/latest", "code")
    assert _rows(latest.select(*products.latest_per_code(dump).columns)) == _rows(products.latest_per_code(dump))
    assert latest.filter("code = '100'").first().product_name == "b3"


def test_stream_missing_counts(spark, scratch):
    chunks = _dump_chunks()
    _run(spark, chunks, f"{scratch}/src", lambda s: jobs.start_missing_counts(s, f"{scratch}/counts", f"{scratch}/cp"))
    dump = dump_frame(spark, [r for c in chunks for r in c])
    assert _rows(spark.read.parquet(f"{scratch}/counts")) == _rows(count_missing_values(dump))


def test_stream_word_count(spark, scratch):
    chunks = [["the cat", "", "the  end "], ["The cat", "x"], ["the"], ["a\tb c"]]
    _run(spark, chunks, f"{scratch}/src", lambda s: jobs.start_word_count(s, f"{scratch}/changes", f"{scratch}/cp"), fmt="text")
    lines = spark.createDataFrame([(v,) for c in chunks for v in c], "value string")
    got = jobs.read_latest(spark, f"{scratch}/changes", "word")
    assert _rows(got) == _rows(text.count_words(lines))
    compacted = jobs.compact_latest(spark, f"{scratch}/changes", "word", f"{scratch}/compacted")
    assert _rows(compacted) == _rows(text.count_words(lines))
    changes = spark.read.parquet(f"{scratch}/changes")
    last = changes.agg({"batch_id": "max"}).first()[0]
    emitted = {r.word: r["count"] for r in changes.filter(changes.batch_id == last).collect()}
    assert emitted == {"a\tb": 1, "c": 1}


def _forget_last_commit(checkpoint):
    """Make the last batch look uncommitted, as after a crash between writing
    its output and recording it, so a restart replays it."""
    import os

    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")
    return last


def test_replayed_batches_do_not_duplicate_output(spark, scratch):
    chunks = _dump_chunks()
    src = f"{scratch}/src"
    for rows in chunks:
        dump_frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
    dump = dump_frame(spark, [r for c in chunks for r in c])
    starts = {
        "ingest": lambda s: jobs.start_dump_ingest(s, f"{scratch}/ingest", f"{scratch}/cp-ingest"),
        "latest": lambda s: jobs.start_latest_per_code(s, f"{scratch}/latest", f"{scratch}/cp-latest"),
        "missing": lambda s: jobs.start_missing_counts(s, f"{scratch}/missing", f"{scratch}/cp-missing"),
    }
    for name, start in starts.items():
        for attempt in range(2):
            query = start(jobs.file_stream(spark, src, DUMP_SCHEMA, max_files_per_trigger=1))
            query.awaitTermination()
            assert query.exception() is None
            if attempt == 0:
                last = _forget_last_commit(f"{scratch}/cp-{name}")
                assert last >= 1
                if name == "latest":  # stopped after the old output went, before the new one came
                    shutil.rmtree(f"{scratch}/latest/batch_id={last}")
    assert _rows(jobs.read_batches(spark, f"{scratch}/ingest/products")) == _rows(products.typed_products(dump))
    assert _rows(jobs.read_batches(spark, f"{scratch}/ingest/quarantine")) == _rows(products.quarantined_rows(dump))
    latest = jobs.read_latest(spark, f"{scratch}/latest", "code")
    assert _rows(latest.select(*products.latest_per_code(dump).columns)) == _rows(products.latest_per_code(dump))
    assert _rows(spark.read.parquet(f"{scratch}/missing")) == _rows(count_missing_values(dump))
