"""Streaming ingestion of provider collection runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.plans.arrivals import find_arrivals, with_source_file
from quoteloom.plans.bronze import get_load_count, prepare_load, publish_load
from quoteloom.plans.compaction import MAX_FOLDERS, compact
from quoteloom.sources.lake import Lake
from quoteloom.streaming.landing import read_landing, start_stream
from quoteloom.streaming.views import IncrementalView
from quoteloom.tables import PROVIDER_BARS


def start_provider_runs_stream(
    lake: Lake,
    landing_dir: str,
    catalog: DataFrame,
    views: Sequence[IncrementalView] = (),
    interval: str | None = None,
    *,
    trace_all: bool = False,
) -> StreamingQuery:
    """Ingest runs into Bronze as their files arrive, and update ``views`` in the same commit.

    A run may arrive in parts, and a part may arrive after later runs; see ``arrivals.py``. The lake
    records every processed file, so replaying a batch is a no-op. Late parts are always audited per
    response; ``trace_all`` enables the same audit for on-time parts.
    """

    def prime_views() -> None:
        for view in views:
            view.prime(lake, catalog)

    def ingest_batch(bars: DataFrame, _batch_id: int) -> None:
        arrivals = find_arrivals(lake, bars)
        if not arrivals.parts:
            return
        prime_views()
        load = prepare_load(lake, arrivals, catalog, trace_all)
        writes = [
            write for view in views for write in view.advance(lake, load, catalog)
        ]
        load_count = get_load_count(lake) + 1
        publish_load(
            lake, load, *writes, notes={view.progress: load_count for view in views}
        )
        compact(lake, max_folders=MAX_FOLDERS)

    prime_views()
    bars = with_source_file(
        read_landing(lake.spark, landing_dir, PROVIDER_BARS), landing_dir
    )
    return start_stream(bars, lake, "provider_runs", ingest_batch, interval)
