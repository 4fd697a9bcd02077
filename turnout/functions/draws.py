"""Seeded pseudo-random values hashed from row keys, so they are deterministic across retries and repartitioning."""

from turnout.functions.expressions import literal

_MANTISSA_BITS = 53


def lot(seed: int, namespace: str, *keys: str) -> str:
    """Return a seeded 64-bit hash per key. Different namespaces produce independent values."""
    return f"xxhash64({literal(seed)}, {literal(namespace)}, {', '.join(keys)})"


def uniform(seed: int, namespace: str, *keys: str) -> str:
    """Return a uniformly distributed value in [0, 1) per key."""
    return f"(shiftrightunsigned({lot(seed, namespace, *keys)}, {64 - _MANTISSA_BITS}) / {2**_MANTISSA_BITS})"
