"""Golomb coding of sorted integers, with a power of two as the divisor (a Rice code)."""

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def golomb_encode(values: np.ndarray) -> bytes:
    """Delta-encode a non-empty, ascending array of non-negative integers: all remainders, then all unary quotients.

    Random values take about log2(mean delta) + 1.5 bits each.
    """
    deltas = np.diff(values, prepend=0).astype("<i8")
    bit_width = round(math.log2(max(math.log(2) * values[-1] / len(values), 1)))
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=bit_width, bitorder="little"
    )
    quotient_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(quotient_ends[-1], np.uint8)
    quotients[quotient_ends - 1] = 1
    payload = np.packbits(np.concatenate([remainders.ravel(), quotients]))
    return struct.pack(_HEADER_FORMAT, len(values), bit_width) + payload.tobytes()


def golomb_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `golomb_encode` back to the original integers."""
    n_values, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    packed = np.packbits(
        bits[: n_values * bit_width].reshape(n_values, bit_width),
        axis=1,
        bitorder="little",
    )
    remainders = np.zeros((n_values, 8), np.uint8)
    remainders[:, : packed.shape[1]] = packed
    quotients = np.diff(np.flatnonzero(bits[n_values * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders.view("<i8").ravel())
