"""Vectorised CRC-32C for batches of byte strings; the standard library only provides CRC-32.

The checksum is linear over GF(2), so messages are split into blocks that are checksummed in
parallel. Each block's CRC is then shifted by the length of the following blocks and combined.
"""

from collections.abc import Sequence

import numpy as np

# The Castagnoli polynomial, in bit-reversed form.
_POLYNOMIAL = 0x82F63B78
_UINT32_MASK = 0xFFFFFFFF
_BLOCK_DOUBLINGS = 5
_BLOCK_BYTES = 4 << _BLOCK_DOUBLINGS


def _build_word_shift_table() -> np.ndarray:
    """Build the per-byte lookup tables that advance the CRC register by four zero bytes."""
    table = np.arange(256, dtype="<u4") << np.arange(0, 32, 8, dtype="<u4")[:, None]
    for _ in range(32):
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
    return table


def _compute_init_prefix() -> bytes:
    """Compute the four-byte prefix that takes a zeroed register to the CRC's initial value."""
    register = _UINT32_MASK
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(4, "little")


_WORD_SHIFT = _build_word_shift_table()
_LEAD_IN = _compute_init_prefix()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message."""
    padded = [
        bytes(-(len(message) + 4) % _BLOCK_BYTES) + _LEAD_IN + message
        for message in messages
    ]
    n_blocks = np.array([len(message) // _BLOCK_BYTES for message in padded], np.int64)
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _BLOCK_BYTES // 4)
    registers = np.zeros(len(blocks), "<u4")
    for words in blocks.T:
        registers = _apply_shift(_WORD_SHIFT, registers ^ words)

    ends = np.cumsum(n_blocks)
    trailing_words = (
        np.repeat(ends, n_blocks) - 1 - np.arange(len(blocks))
    ) << _BLOCK_DOUBLINGS
    shift_table = _WORD_SHIFT
    while trailing_words.any():
        to_shift = np.flatnonzero(trailing_words & 1)
        registers[to_shift] = _apply_shift(shift_table, registers[to_shift])
        shift_table = _apply_shift(shift_table, shift_table.ravel()).reshape(
            shift_table.shape
        )
        trailing_words >>= 1
    return np.bitwise_xor.reduceat(registers, ends - n_blocks) ^ np.uint32(_UINT32_MASK)


def _apply_shift(shift_table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    crc0, crc1, crc2, crc3 = map(
        np.take, shift_table, registers.view(np.uint8).reshape(-1, 4).T
    )
    return crc0 ^ crc1 ^ crc2 ^ crc3
