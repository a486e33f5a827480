"""Per-task correlation of a *tile*: a pair of host blocks, or one block paired with itself."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MIN_SHARED_WINDOWS = 12
MIN_CORRELATION = 0.8

# Process windows in chunks of this size to bound the size of the dense matrices.
WINDOWS_PER_CHUNK = 4096

# Relative tolerance for treating loads as constant, since means of equal readings can differ.
_LOAD_TOLERANCE = 1e-13

# A variance below this fraction of the sum of squares has lost too much precision to be reliable.
_CANCELLATION_THRESHOLD = 1e-7


class _LoadProfile(NamedTuple):
    """A host's sorted windows and its loads, scaled to a magnitude of at most 1."""

    windows: np.ndarray
    loads: np.ndarray


def link_tile(tile: pa.Table) -> pa.Table:
    """Correlate a tile's ``left`` nodes with its ``right`` nodes.

    Returns:
        ``farm``, ``node`` and ``parent`` (the component's smallest node) for each non-root node.
    """
    tile = tile.sort_by("node")
    profiles = [
        _build_profile(*arrays) for arrays in zip(tile["windows"], tile["loads"])
    ]
    left = np.flatnonzero(tile["left"])
    right = np.flatnonzero(tile["right"])
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    if len(left) and len(right):
        block_profiles = [profiles[n] for n in left], [profiles[n] for n in right]
        adjacency[np.ix_(left, right)] = _find_correlated_pairs(*block_profiles)
    roots = _label_connected_components(adjacency | adjacency.T)
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    parents = tile["node"].take(roots[non_roots])
    return (
        tile.select(["farm", "node"]).take(non_roots).append_column("parent", parents)
    )


def _build_profile(windows: pa.ListScalar, loads: pa.ListScalar) -> _LoadProfile:
    window_ids = windows.values.to_numpy()
    values = loads.values.to_numpy()
    order = np.argsort(window_ids)
    return _LoadProfile(
        window_ids[order], values[order] / (np.abs(values).max() or 1.0)
    )


def _find_correlated_pairs(
    left: list[_LoadProfile], right: list[_LoadProfile]
) -> np.ndarray:
    """Return a boolean matrix of the pairs that correlate over their shared windows."""
    num_shared, x, y, xx, yy, xy = _compute_pairwise_sums(left, right)
    x_variance = num_shared * xx - x * x
    y_variance = num_shared * yy - y * y
    is_eligible = (num_shared >= MIN_SHARED_WINDOWS) & (xx > 0) & (yy > 0)
    threshold = _CANCELLATION_THRESHOLD * num_shared
    is_stable = (x_variance > threshold * xx) & (y_variance > threshold * yy)
    is_strong = num_shared * xy - x * y >= MIN_CORRELATION * np.sqrt(
        np.abs(x_variance * y_variance)
    )
    is_correlated = is_eligible & is_stable & is_strong
    needs_recompute = is_eligible & ~is_stable
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        candidates = [right[column] for column in np.flatnonzero(needs_recompute[row])]
        is_correlated[row, needs_recompute[row]] = _correlate_directly(
            left[row], candidates
        )
    return is_correlated


def _compute_pairwise_sums(
    left: list[_LoadProfile], right: list[_LoadProfile]
) -> np.ndarray:
    """Return the count and the sums of x, y, xx, yy and xy over each pair's shared windows."""
    windows = np.unique(np.concatenate([profile.windows for profile in left]))
    left, right = list(map(_center_profile, left)), list(map(_center_profile, right))
    sums = np.zeros((6, len(left), len(right)))
    for start in range(0, len(windows), WINDOWS_PER_CHUNK):
        chunk = windows[start : start + WINDOWS_PER_CHUNK]
        (has_x, x), (has_y, y) = _to_dense_matrices(left, chunk), _to_dense_matrices(
            right, chunk
        )
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        sums += [first @ second.T for first, second in factors]
    return sums


def _center_profile(profile: _LoadProfile) -> _LoadProfile:
    loads = profile.loads - np.median(profile.loads)
    return _LoadProfile(
        profile.windows,
        loads * (np.abs(loads) > _LOAD_TOLERANCE * np.abs(profile.loads)),
    )


def _to_dense_matrices(
    profiles: list[_LoadProfile], window_chunk: np.ndarray
) -> np.ndarray:
    """Return two host-by-window matrices: a presence mask and the loads."""
    matrices = np.zeros((2, len(profiles), len(window_chunk)))
    for row, (windows, loads) in enumerate(profiles):
        indices = np.searchsorted(windows, window_chunk).clip(max=len(windows) - 1)
        is_present = windows[indices] == window_chunk
        matrices[:, row] = is_present, is_present * loads[indices]
    return matrices


def _correlate_directly(
    host: _LoadProfile, candidates: list[_LoadProfile]
) -> np.ndarray:
    """Correlate a host with several others at once, centring each pair on its shared windows."""
    windows, loads = map(np.concatenate, zip(*candidates))
    indices = np.searchsorted(host.windows, windows).clip(max=len(host.windows) - 1)
    is_shared = host.windows[indices] == windows
    pair_ids = np.repeat(
        np.arange(len(candidates)), [len(profile.loads) for profile in candidates]
    )[is_shared]
    starts = np.searchsorted(pair_ids, np.arange(len(candidates)))
    pair_loads = np.array([host.loads[indices[is_shared]], loads[is_shared]])
    low, high, total = (
        f.reduceat(pair_loads, starts, axis=1) for f in (np.minimum, np.maximum, np.add)
    )
    both_vary = (high - low > _LOAD_TOLERANCE * np.maximum(high, -low)).all(axis=0)
    x, y = pair_loads - (total / np.bincount(pair_ids))[:, pair_ids]
    xx, yy, xy = np.add.reduceat([x * x, y * y, x * y], starts, axis=1)
    return both_vary & (xy >= MIN_CORRELATION * np.sqrt(xx * yy))


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
