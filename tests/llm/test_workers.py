"""What Python workers keep between tasks."""

from __future__ import annotations

from pathlib import Path

from shelfcast.llm.workers import map_arrow


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


def test_tasks_return_the_memory_that_they_freed(spark):
    kept = []

    class Rows:
        """Gives the function that would run in a worker."""

        sparkSession = spark

        def mapInArrow(self, function, schema):
            return function

    def work(batches):
        blocks = [bytes(2000) for _ in range(150_000)]
        kept.append(blocks[-1])  # the memory before it can't be returned by freeing alone
        yield _resident_mb()

    during, = map_arrow(Rows(), work, "x long")(iter([]))
    assert during - _resident_mb() > 200
