"""Slices of text batches: what they need, and what they leave behind."""

import subprocess
import sys

import pyarrow as pa

from refaudit.llm.common import text_slices

# Batches come as a stream, as they do in Spark's Python workers.
SLICES = """
import sys
import pyarrow as pa
from refaudit.llm.common import text_slices
for batch in pa.ipc.open_stream(sys.stdin.buffer):
    print([part.num_rows for part in text_slices(batch, "text", limit=7)])
"""


def test_slices_need_no_other_import():
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "defg", "", "h" * 9, "i"]})
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, batch.schema) as writer:
        writer.write_batch(batch)
    found = subprocess.run([sys.executable, "-c", SLICES], input=stream.getvalue().to_pybytes(), capture_output=True)
    assert found.stdout.split(b"\n")[0] == b"[4, 1, 1]", found.stderr.decode()


def test_memory_of_a_slice_is_given_back_before_the_next(monkeypatch):
    events = []

    class Pool:
        def release_unused(self):
            events.append("released")

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    for part in text_slices(pa.RecordBatch.from_pydict({"text": ["abc", "defg", "hijk"]}), "text", limit=7):
        events.append(part.num_rows)
    assert events == [2, "released", 1, "released"]
