"""Fill nodata gaps in raster tiles by interpolating inward from the gap edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TILE_KEY = ("day", "tile_x", "tile_y")


def fill_tiles(
    batches: Iterator[pa.RecordBatch], rings: int
) -> Iterator[pa.RecordBatch]:
    """Fill gaps up to ``rings`` cells deep. The input cells must be sorted by tile.

    Each cell has a zero-based ``column`` and ``row`` within its tile. Many small tiles are
    processed together, and a tile that spans batches is buffered until it is complete.
    """
    buffered = []
    for batch in batches:
        cells = pa.Table.from_batches([*buffered, batch])
        tile_ids = _assign_tile_ids(cells)
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        buffered = cells.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield from _fill_rings(cells.slice(0, last_tile_start), rings).to_batches()
    if buffered:
        yield from _fill_rings(pa.Table.from_batches(buffered), rings).to_batches()


def _assign_tile_ids(cells: pa.Table) -> np.ndarray:
    keys = (cells[name].to_numpy() for name in TILE_KEY)
    is_tile_start = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.cumsum(is_tile_start)])


def _fill_rings(cells: pa.Table, rings: int) -> pa.Table:
    """Impute each missing cell with the mean of its non-missing neighbours, one ring at a time.

    Adds a ``ring`` column: 0 for original values, and null for cells that remain unfilled.
    """
    # Give each cell a flat index across all tiles, padded so that neighbour lookups never wrap.
    x = cells["column"].to_numpy() + 1
    y = cells["row"].to_numpy() + 1
    width, height = x.max() + 2, y.max() + 2
    cell_ids = (_assign_tile_ids(cells) * width + x) * height + y
    order = np.argsort(cell_ids)
    cell_ids = cell_ids[order]
    values = cells["value"].to_numpy()[order]

    offsets = np.array(
        [dx * height + dy for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
    )
    missing_idx = np.flatnonzero(np.isnan(values))
    neighbour_ids = cell_ids[missing_idx, None] + offsets
    neighbour_idx = np.searchsorted(cell_ids, neighbour_ids).clip(max=len(cell_ids) - 1)
    # Point absent neighbours at the missing cell itself, whose NaN is excluded from the mean.
    neighbour_idx = np.where(
        cell_ids[neighbour_idx] == neighbour_ids, neighbour_idx, missing_idx[:, None]
    )

    ring = np.zeros(len(cell_ids), np.int32)
    for ring_number in range(1, rings + 1):
        fillable = ~np.isnan(values[neighbour_idx]).all(axis=1)
        if not fillable.any():
            break
        values[missing_idx[fillable]] = np.nanmean(
            values[neighbour_idx[fillable]], axis=1
        )
        ring[missing_idx[fillable]] = ring_number
        missing_idx = missing_idx[~fillable]
        neighbour_idx = neighbour_idx[~fillable]

    null_mask = np.isnan(values)
    filled = cells.drop_columns("value").take(order)
    filled = filled.append_column("value", pa.array(values, mask=null_mask))
    return filled.append_column("ring", pa.array(ring, mask=null_mask))
