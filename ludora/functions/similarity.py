"""Set similarity on sorted term-index arrays: Jaccard distance and MinHash signatures."""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prime modulus of the MinHash family h(i) = ((1 + i) * a + b) mod p, as in Spark ML's MinHashLSH.
MINHASH_PRIME = 2038074743


def jaccard_distance(a: Column, b: Column) -> Column:
    """1 - |a ∩ b| / |a ∪ b| on term sets (counts ignored); null when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.lit(1.0) - F.try_divide(inter.cast("double"), union.cast("double"))


def minhash_coefficients(tables: int = 3, seed: int = 42) -> list[tuple[int, int]]:
    """``tables`` pairs (a, b) with 1 <= a < p and 0 <= b < p, fixed by ``seed``."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MINHASH_PRIME), rng.randrange(0, MINHASH_PRIME)) for _ in range(tables)]


def _hash_with(a: int, b: int):
    return lambda i: F.pmod((i.cast("bigint") + 1) * F.lit(a) + F.lit(b), F.lit(MINHASH_PRIME))


def minhash_signature(indices: Column, coefficients: list[tuple[int, int]]) -> Column:
    """[h_1, ..., h_t] with h_t = min over i of ((1 + i) * a_t + b_t) mod p, exact in 64 bits."""
    return F.array(
        *[
            F.array_min(
                F.transform(indices, _hash_with(a, b))
            )
            for a, b in coefficients
        ]
    )


def collides(sig_a: Column, sig_b: Column, tables: int = 3) -> Column:
    """True when the two signatures agree in at least one hash table."""
    cond = F.lit(False)
    for t in range(tables):
        cond = cond | (sig_a[t] == sig_b[t])
    return cond
