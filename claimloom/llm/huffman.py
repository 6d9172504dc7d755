"""Length-limited canonical Huffman coding for arrays of ids.

Code lengths are computed with package-merge (Larmore and Hirschberg, 1990) and are optimal under the limit. Only
the lengths need to be stored, since codes are assigned in (length, id) order. Bits are written MSB first.
"""

from functools import cached_property

import numpy as np

from claimloom.llm.tasks import lengths_to_offsets, enumerate_runs

# A code must fit in the decoder's four-byte window, and may start at any bit of the first byte.
MAX_CODE_LENGTH = 24


class HuffmanCode:
    """A canonical Huffman code. ``lengths[id]`` is the code length in bits, or 0 for an unused id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_entries = 1 << (
            self.width - self.lengths[self._in_order].astype(np.int64)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_length: int) -> "HuffmanCode":
        """Build the optimal code for the frequencies ``counts[id]``, limiting code lengths to ``max_length`` bits."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 2**max_length:
            raise ValueError(
                f"{len(used_ids)} different ids cannot be coded with a limit of {max_length} bits"
            )
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        leaves = counts[ids_by_count]
        packages = counts[:0]
        leaf_masks = []
        for _ in range(max_length):
            merged = np.concatenate([leaves, packages])
            order = np.argsort(merged, kind="stable")
            leaf_masks.append(order < len(leaves))
            packages = merged[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(leaves) - 2, 1)
        for leaf_mask in reversed(leaf_masks):
            num_leaves = int(leaf_mask[:num_selected].sum())
            lengths[ids_by_count[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each run ``ids[bounds[i]:bounds[i + 1]]``, padding it to a byte boundary.

        Returns the encoded bytes and the bit offset of each id, followed by the end offset.
        """
        if not len(ids):
            return np.zeros(0, np.uint8), np.zeros(1, np.int64)
        bit_lengths = self.lengths[ids]
        edges = np.unique(bounds)
        bit_lengths[edges[1:] - 1] += (
            -np.add.reduceat(bit_lengths, edges[:-1], dtype=np.int64) % 8
        ).astype(np.uint8)
        offsets = lengths_to_offsets(bit_lengths)
        # Place each code in a 64-bit window aligned to the 32-bit word that contains its first bit.
        shifts = (offsets[:-1] & 31).astype(np.uint8)
        first_in_word = np.concatenate(
            [[0], np.flatnonzero(shifts[1:] < shifts[:-1]) + 1]
        )
        windows = np.bitwise_or.reduceat(
            self._left_aligned[ids] >> shifts, first_in_word
        )
        words = np.zeros(len(windows) + 1, np.uint32)
        words[:-1] = windows >> 32
        words[1:] |= windows.astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[: offsets[-1] // 8], offsets

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids starting at each bit offset ``checkpoints[i]``, vectorized across checkpoints."""
        num_steps = int(counts.max(initial=0))
        padded = payload + bytes(num_steps * MAX_CODE_LENGTH // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        id_table, length_table = self._tables
        ids = np.empty((num_steps, len(counts)), np.uint32)
        offsets = checkpoints.astype(np.int64)
        for step in range(num_steps):
            table_indices = (
                windows[offsets >> 3] >> (32 - self.width - (offsets & 7))
            ) & (2**self.width - 1)
            ids[step] = id_table[table_indices]
            offsets += length_table[table_indices]
        return ids.T[np.arange(num_steps) < counts[:, None]]

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._table_entries)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.width)
        return codes

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping the next ``width`` bits to the decoded id and its code length."""
        ids = np.resize(np.repeat(self._in_order, self._table_entries), 2**self.width)
        return ids.astype(np.uint32), np.append(self.lengths, np.uint8(0))[ids]


def checkpoint_spans(
    lengths: np.ndarray, interval: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each checkpoint's global start index and id count, with one checkpoint every ``interval`` ids per run."""
    run, span_idx = enumerate_runs(-(-lengths // interval))
    return lengths_to_offsets(lengths)[run] + span_idx * interval, np.minimum(
        lengths[run] - span_idx * interval, interval
    )
