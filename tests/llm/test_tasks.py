import mmap
from pathlib import Path

import numpy as np

from kinrec.llm import tasks


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_task_releases_freed_memory_to_os():
    retained_arrays = []

    def fragment_heap(batches):
        # Retained arrays are interleaved with freed ones, fragmenting the heap as cache entries would.
        arrays = [np.ones(2**12) for _ in range(2**12)]
        retained_arrays.extend(arrays[63::64])
        yield resident_bytes()

    (peak_rss,) = tasks._run_and_release_memory(fragment_heap, [])
    assert peak_rss - resident_bytes() > 2**26
