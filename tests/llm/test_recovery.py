"""Tests for recovery from executor loss: recomputed shuffle output must be consistent with the surviving output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError

import corpus_pipeline
from appvitals.llm import queries
from appvitals.llm.chat import format_conversations
from appvitals.session import session_settings
from tests.comparing import collect_sorted


@contextmanager
def losing_shuffle_output(spark) -> Iterator[set[int]]:
    """Unregister the first map task's output once for each new shuffle. Yields the affected shuffle IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def unregister_map_outputs() -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                # Spark may clean up a shuffle at any time.
                with suppress(Py4JJavaError):
                    if not tracker.findMissingPartitions(shuffle_id).get().contains(0):
                        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                        affected_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()


@pytest.fixture(scope="module")
def split_dir(spark, sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("documents", "benchmark", "pages", "embeddings", "conversations"):
        queries.read_table(spark, sample_dir, name).repartition(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def chat_windows(spark, data_dir):
    return format_conversations(queries.read_table(spark, data_dir, "conversations"))


def pipeline_pieces(spark, data_dir):
    return corpus_pipeline.run(spark, data_dir).drop("sequence_id", "offset")


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.url_verdicts,
        queries.secret_report,
        queries.near_duplicate_embeddings,
        chat_windows,
        pipeline_pieces,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, split_dir, query):
    expected = collect_sorted(query(spark, split_dir))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf), losing_shuffle_output(
        spark
    ) as affected_ids:
        assert collect_sorted(query(spark, split_dir)) == expected
    assert affected_ids
