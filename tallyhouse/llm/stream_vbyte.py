"""Stream VByte codec: variable-length encoding of uint32 values as control and data streams.

Based on Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value uses one to four little-endian data
bytes. Each control byte stores ``length - 1`` for four values, in two bits each, low bits first.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Maps each control byte to a mask of the stored bytes (four values, four bytes each).
_BYTE_MASKS = np.arange(4) <= (np.arange(256)[:, None, None] >> _SHIFTS[:, None] & 3)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8).compress(
        _stored_byte_mask(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values using one table lookup per control byte."""
    byte_indices = np.flatnonzero(_stored_byte_mask(control, count))
    if len(byte_indices) != len(data):
        raise ValueError(
            f"The control bytes call for {len(byte_indices)} data bytes, not {len(data)}"
        )
    decoded = np.zeros(4 * count, np.uint8)
    decoded[byte_indices] = data
    return decoded.view("<u4")


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
