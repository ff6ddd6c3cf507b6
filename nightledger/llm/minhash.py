"""MinHash locality-sensitive hashing (LSH), with banding tuned for a target recall."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nightledger.llm.arrays import splitmix64


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets collide if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = 64
    ) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` at the given ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return one row of band keys per segment of ``hashes``. Segments must be non-empty."""
        keys = np.tile(splitmix64(np.arange(self.bands)), (len(offsets) - 1, 1))
        values = hashes.astype(np.uint32)
        multipliers = (
            splitmix64(np.arange(self.bands * self.rows) + 1).astype(np.uint32) | 1
        )
        for hash_index, multiplier in enumerate(multipliers):
            band = hash_index // self.rows
            min_hashes = np.minimum.reduceat(values * multiplier, offsets[:-1])
            keys[:, band] = splitmix64(keys[:, band] + min_hashes)
        return keys
