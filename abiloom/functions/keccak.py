"""Vectorized Keccak-256. Spark has no built-in for it, and SHA3-256 uses different padding."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_RATE_BYTES = 136
# Messages per vectorized batch; small enough for their state to fit in the CPU cache.
_LANES = 2048


def _iota_constants() -> np.ndarray:
    """Generate the 24 round constants using the LFSR defined in FIPS 202."""
    constants, lfsr = [], 1
    for _ in range(24):
        constant = 0
        for bit in range(7):
            constant |= (lfsr & 1) << (2**bit - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
        constants.append(constant)
    return np.array(constants, dtype=np.uint64)


def _rho_and_pi() -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's source index (pi step) and rotation offset (rho step)."""
    sources = np.zeros(25, dtype=np.intp)
    rotations = np.zeros((25, 1), dtype=np.uint64)
    x, y = 1, 0
    for step in range(24):
        source = x + 5 * y
        x, y = y, (2 * x + 3 * y) % 5
        sources[x + 5 * y], rotations[x + 5 * y] = (
            source,
            (step + 1) * (step + 2) // 2 % 64,
        )
    return sources, rotations


_ROUND_CONSTANTS = _iota_constants()
_SOURCES, _TURNS = _rho_and_pi()


def keccak256(messages: Sequence[bytes], padding: int = 0x01) -> np.ndarray:
    """Return one row of 32 digest bytes per message. A ``padding`` of 0x06 gives SHA3-256."""
    rows_by_block_count = defaultdict(list)
    for row, message in enumerate(messages):
        rows_by_block_count[len(message) // _RATE_BYTES + 1].append(row)
    digests = np.empty((len(messages), 32), dtype=np.uint8)
    for n_blocks, rows in rows_by_block_count.items():
        for start in range(0, len(rows), _LANES):
            batch = rows[start : start + _LANES]
            digests[batch] = _sponge(
                [messages[row] for row in batch], n_blocks, padding
            )
    return digests


def topic_hashes(signatures: Sequence[str]) -> list[str]:
    """Return the topic0 hash of each event signature as lowercase hex."""
    return [
        "0x" + digest.tobytes().hex()
        for digest in keccak256([s.encode() for s in signatures])
    ]


def _sponge(messages: list[bytes], n_blocks: int, padding: int) -> np.ndarray:
    """Pad and absorb a batch of messages with the same block count, and return their digests."""
    suffix = bytes([padding])
    padded = bytearray().join(
        (m + suffix).ljust(n_blocks * _RATE_BYTES, b"\0") for m in messages
    )
    message_bytes = np.frombuffer(padded, dtype=np.uint8).reshape(len(messages), -1)
    message_bytes[:, -1] |= 0x80
    state = np.zeros((25, len(messages)), dtype=np.uint64)
    for block in np.split(message_bytes.view("<u8").T, n_blocks):
        state[: _RATE_BYTES // 8] ^= block
        state = _permute(state)
    return np.ascontiguousarray(state[:4].T, dtype="<u8").view(np.uint8)


def _permute(state: np.ndarray) -> np.ndarray:
    """Apply Keccak-f[1600] to a state with one row per lane (25) and one column per message."""
    grid = state.reshape(5, 5, -1)
    for round_constant in _ROUND_CONSTANTS:
        parity = np.bitwise_xor.reduce(grid, axis=0)
        grid ^= np.roll(parity, 1, axis=0) ^ _rotate(
            np.roll(parity, -1, axis=0), np.uint64(1)
        )
        grid = _rotate(grid.reshape(25, -1)[_SOURCES], _TURNS).reshape(5, 5, -1)
        grid ^= ~np.roll(grid, -1, axis=1) & np.roll(grid, -2, axis=1)
        grid[0, 0] ^= round_constant
    return grid.reshape(25, -1)


def _rotate(lanes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (lanes << offsets) | (lanes >> ((np.uint64(64) - offsets) % np.uint64(64)))
