"""Serving a stream of recommendation requests against stored vectors.

Each batch of requests is answered as in batch serving: every requested user
is scored once, on the executors, whatever the size of the catalogue.  The
answers of a batch join the response dataset together, once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartvec.operators.requests import answer_requests, parse_requests
from cartvec.sources.parts import write_part
from cartvec.streaming.ingest import each_batch


def serve_stream(requests: DataFrame, saved: DataFrame, vectors: DataFrame, path: str, checkpoint: str, k: int = 10,
                 trigger: str = "available_now", wait: bool = True) -> StreamingQuery:
    """Answer a stream of requests into the response dataset at ``path`` (read it with ``read_parts`` and ``RESPONSE``)."""
    def answer(batch: DataFrame, number: int) -> None:
        write_part(answer_requests(parse_requests(batch), saved, vectors, k), path, writer=checkpoint, batch=number)

    return each_batch(requests, answer, checkpoint, trigger, wait)
