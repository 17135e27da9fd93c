import pyarrow as pa

from terrace.llm.frames import BATCH_BYTES, map_arrow


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["texts", "bytes"])


def test_workers_get_long_texts_in_small_batches(spark):
    texts = spark.range(0, 6000, 1, 1).selectExpr("repeat('some words ', 300) AS text")
    found = map_arrow(texts, _sizes, "texts long, bytes long").collect()
    assert sum(row.texts for row in found) == 6000
    assert max(row.bytes for row in found) <= 1.1 * BATCH_BYTES


def test_a_limit_set_by_the_session_stands(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    found = map_arrow(own.range(0, 1000, 1, 1).selectExpr("repeat('some words ', 300) AS text"), _sizes, "texts long, bytes long").collect()
    assert sum(row.texts for row in found) == 1000
    assert max(row.bytes for row in found) <= 1.1 * (1 << 20)
