"""Bit-sliced Hamming distance computation, 64 fingerprints at a time.

Plane ``b`` holds bit ``b`` of every fingerprint, so one 64-bit word of a plane covers a block of 64
fingerprints, each in its own lane. Distance counters use the same layout: word ``k`` of a counter
holds bit ``k`` of all 64 running distances.
"""

from collections.abc import Iterator

import numpy as np

from tonearm.llm.ragged import batch_slices, expand_ranges, runs

LANES = 64

# Entry n has the lowest n lanes set.
_LOW_LANE_MASKS = np.array(
    [(1 << num_lanes) - 1 for num_lanes in range(LANES + 1)], np.uint64
)
_BLOCKS_PER_BATCH = 1 << 14


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each a row of words."""
    bits = to_bit_matrix(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, key_mask: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of all pairs equal under ``key_mask`` and within Hamming distance ``radius``.

    ``fingerprints`` must be sorted by their masked bits. Pairs are yielded in bounded batches.
    """
    planes = to_bit_planes(fingerprints)
    bucket_bounds = runs(fingerprints & np.uint64(key_mask))
    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    non_key_bits = [bit for bit in range(LANES) if not key_mask >> bit & 1]
    for batch in batch_slices(block_counts, _BLOCKS_PER_BATCH):
        probe_indices, blocks = expand_ranges(
            starts[batch] // LANES, block_counts[batch]
        )
        probe_indices += batch.start
        lane_masks = _lane_mask_before(
            ends[probe_indices], blocks
        ) & ~_lane_mask_before(starts[probe_indices], blocks)
        match_indices, lane_masks = _match_within_radius(
            planes,
            non_key_bits,
            fingerprints[probe_indices],
            blocks,
            lane_masks,
            radius,
        )
        rows, lane_indices = np.nonzero(to_bit_matrix(lane_masks))
        yield probe_indices[match_indices[rows]], blocks[
            match_indices[rows]
        ] * LANES + lane_indices


def _match_within_radius(
    planes: np.ndarray,
    bits: list[int],
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return matching indices and lane masks.

    Counters start ``radius`` below their maximum, so an overflow deactivates the lane. A block is
    pruned as soon as it has no active lanes.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius
    counters = [
        np.full(len(probes), _LOW_LANE_MASKS[LANES * (initial_count >> k & 1)])
        for k in range(counter_width)
    ]
    probe_indices = np.arange(len(probes))
    for offset in range(0, len(bits), 2):
        diffs = [
            planes[bit][blocks] ^ -(probes >> bit & 1)
            for bit in bits[offset : offset + 2]
        ]
        diff_a, diff_b = (*diffs, 0)[:2]
        # A carry-save adder consumes two planes at once and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for k in range(1, counter_width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks = (
                probe_indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
        if not len(probe_indices):
            break
    return probe_indices, lane_masks


def _lane_mask_before(indices: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[(indices - blocks * LANES).clip(0, LANES)]
