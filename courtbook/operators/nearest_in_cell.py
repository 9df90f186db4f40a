"""The arithmetic of a nearest-neighbour search within one cell, as a task runs it.

It is sent to the executors by value, so it may import nothing from this package.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Searches go in blocks so that their distance matrix stays in the processor's cache.
_BLOCK_SIZE = 64


def _to_matrix(points: pa.Table) -> np.ndarray:
    return pc.list_flatten(points["vector"]).to_numpy().reshape(points.num_rows, -1)


def search(seekers: pa.Table, residents: pa.Table, k: int) -> pa.Table:
    """Each seeker's `k` nearest residents of another owner, if closer than its `radius`."""
    rows = np.empty(0, int)
    columns = np.empty(0, int)
    distances = np.empty(0)
    if seekers.num_rows and residents.num_rows:
        rows, columns, distances = _find_k_nearest(
            seekers, residents, min(k, residents.num_rows)
        )
    return pa.table(
        {
            "id": seekers["id"].take(rows),
            "other_id": residents["id"].take(columns),
            "distance": distances,
        }
    )


def _find_k_nearest(
    seekers: pa.Table, residents: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    from_points = _to_matrix(seekers)
    to_points = _to_matrix(residents)
    owners = residents["owner"].unique()
    from_owners, to_owners = (
        pc.index_in(side["owner"], owners).fill_null(-1).to_numpy()
        for side in (seekers, residents)
    )
    # Ranking by |b|² - 2ab needs one matrix product; centring keeps its rounding error small.
    centre = to_points.mean(axis=0)
    offsets = (to_points - centre).T
    lengths = np.square(offsets).sum(axis=0)

    columns = np.empty((len(from_points), k), int)
    eligible = np.empty(columns.shape, bool)
    for start in range(0, len(from_points), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        scores = -2 * (from_points[block] - centre) @ offsets
        scores += lengths
        scores[from_owners[block, None] == to_owners] = np.inf
        each = np.arange(len(scores))
        for rank in range(k):
            columns[block, rank] = best = scores.argmin(axis=1)
            eligible[block, rank] = np.isfinite(scores[each, best])
            scores[each, best] = np.inf

    distances = np.linalg.norm(from_points[:, None] - to_points[columns], axis=2)
    found = eligible & (distances < seekers["radius"].to_numpy()[:, None])
    return found.nonzero()[0], columns[found], distances[found]
