"""Tests for releasing Python worker memory after a task."""

from pathlib import Path

from candlemill.llm.tasks import releasing


def resident_megabytes():
    return (
        int(Path("/proc/self/status").read_text().partition("RssAnon:")[2].split()[0])
        >> 10
    )


def test_free_memory_in_fragmented_heap_is_returned_to_os():
    retained_blocks = []

    def task(_batches):
        blocks = [b"x" * size for size in [50_000] * 4000]
        retained_blocks.extend(blocks[::-100])
        yield resident_megabytes()

    (peak_mb,) = releasing(task)(iter([]))
    assert resident_megabytes() < peak_mb - 150
