"""Vectorized solver for the small kriging systems of a batch of targets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TARGET_BATCH_SIZE = 500


def krige(
    neighbours: pa.ListArray, sill: float, nugget: float, range_m: float
) -> pa.StructArray:
    """Run simple kriging with covariance ``sill * exp(-distance / range_m)`` plus a nugget.

    Each target has a list of neighbours. A neighbour holds the mean offsets ``dx``, ``dy``, ``dz``
    in metres and the mean ``residual`` of ``n`` stations, so its nugget is divided by ``n``.
    Returns each target's estimated ``residual`` and ``explained`` variance.
    """
    starts = range(0, max(len(neighbours), 1), _TARGET_BATCH_SIZE)
    batches = (neighbours[start : start + _TARGET_BATCH_SIZE] for start in starts)
    return pa.concat_arrays([_solve(batch, sill, nugget, range_m) for batch in batches])


def _solve(
    neighbours: pa.ListArray, sill: float, nugget: float, range_m: float
) -> pa.StructArray:
    counts = pc.list_value_length(neighbours).to_numpy()
    valid_mask = np.arange(counts.max(initial=1)) < counts[:, None]
    flat = neighbours.flatten()
    padded = np.zeros((*valid_mask.shape, 4))
    padded[valid_mask] = np.column_stack(
        [flat.field(name) for name in ("dx", "dy", "dz", "residual")]
    )
    offsets = padded[..., :3]
    residuals = padded[..., 3]

    distances = np.linalg.norm(offsets[:, :, None] - offsets[:, None], axis=-1)
    neighbour_cov = (
        sill
        * np.exp(-distances / range_m)
        * (valid_mask[:, :, None] & valid_mask[:, None])
    )
    station_counts = np.ones(valid_mask.shape)
    station_counts[valid_mask] = flat.field("n")
    neighbour_cov += nugget * np.eye(valid_mask.shape[1]) / station_counts[:, None]
    target_cov = sill * np.exp(-np.linalg.norm(offsets, axis=-1) / range_m) * valid_mask
    weights = np.linalg.solve(neighbour_cov, target_cov[..., None])[..., 0]
    return pa.StructArray.from_arrays(
        [(weights * residuals).sum(axis=1), (weights * target_cov).sum(axis=1)],
        names=["residual", "explained"],
    )
