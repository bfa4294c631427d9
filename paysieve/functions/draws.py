"""Deterministic pseudorandom values, derived by hashing a row's key with a seed.

Unlike ``rand()``, they are stable across task retries, partitioning and input order.
``purpose`` salts the hash so that different uses of the same seed are independent.
"""

from __future__ import annotations

from paysieve.functions.literals import double, text

DEFAULT_SEED = 42


def random_key(key: str, purpose: str, seed: int = DEFAULT_SEED) -> str:
    """Generate a uniform 64-bit integer that can be used to sort rows in random order."""
    return f"xxhash64({key}, {text(f'{purpose}:{seed}')})"


def random_uniform(key: str, purpose: str, seed: int = DEFAULT_SEED) -> str:
    """Generate a uniform double in [0, 1)."""
    return (
        f"(shiftrightunsigned({random_key(key, purpose, seed)}, 11) / {double(2**53)})"
    )


def random_index(key: str, size: int, purpose: str, seed: int = DEFAULT_SEED) -> str:
    """Generate a uniform integer from 0 to ``size - 1``."""
    return f"pmod({random_key(key, purpose, seed)}, {size})"
